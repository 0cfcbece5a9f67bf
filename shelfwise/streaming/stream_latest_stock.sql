-- Final state: each store's latest snapshot of every barcode among current lines.
WITH {current_lines},
l AS (SELECT country, chain, store_name, {norm_barcode} AS barcode, stock_date, store_units, total_units
      FROM cur_stock WHERE stock_date IS NOT NULL),
l2 AS (SELECT * FROM l WHERE barcode IS NOT NULL),
m AS (SELECT country, chain, store_name, barcode, max(stock_date) AS stock_date FROM l2 GROUP BY ALL)
SELECT m.country, m.chain, m.store_name, m.barcode, m.stock_date,
       CAST(coalesce(sum(l2.store_units), 0) AS DECIMAL(20,4)) AS store_units,
       CAST(coalesce(sum(l2.total_units), 0) AS DECIMAL(20,4)) AS total_units
FROM m JOIN l2 ON l2.country = m.country AND l2.chain IS NOT DISTINCT FROM m.chain
  AND l2.store_name IS NOT DISTINCT FROM m.store_name AND l2.barcode = m.barcode AND l2.stock_date = m.stock_date
GROUP BY ALL
