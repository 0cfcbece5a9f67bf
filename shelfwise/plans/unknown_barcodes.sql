-- Normalized barcodes of current lines without a product in their country.
WITH {current_lines},
l AS (SELECT country, {norm_barcode} AS barcode, 1 AS s, 0 AS k FROM cur_sales
      UNION ALL SELECT country, {norm_barcode}, 0, 1 FROM cur_stock),
p AS (SELECT country, {norm_barcode} AS barcode FROM product_master)
SELECT country, barcode, sum(s)::BIGINT AS sales_lines, sum(k)::BIGINT AS stock_lines FROM l
WHERE barcode IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM p WHERE p.country = l.country AND p.barcode = l.barcode)
GROUP BY ALL
