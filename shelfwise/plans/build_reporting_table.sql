-- Sell-out and inventory per reporting week, client group and product.
WITH s AS (SELECT store_id, min(chain_id) AS chain_id FROM store_master WHERE catalogue = 'CAT' GROUP BY ALL),
g AS (SELECT country, chain_id, min(client_group) AS client_group FROM chain_catalogue
      WHERE client_group IS NOT NULL GROUP BY ALL),
f AS (SELECT f.*, CAST(try_strptime(CAST(f.time_id AS VARCHAR), '%Y%m%d') AS DATE) + 7 AS day, p.country,
             {norm_barcode} AS norm, p.brand, p.product_group, p.product_name, g.client_group
      FROM fact_history f LEFT JOIN product_master p USING (product_id) LEFT JOIN s ON s.store_id = f.store_id
      LEFT JOIN g ON g.country = p.country AND g.chain_id = s.chain_id)
SELECT CAST(isoyear(day) AS INTEGER) AS business_year, CAST(week(day) AS INTEGER) AS business_week, country, client_group,
       product_id, norm AS barcode, brand, product_group, product_name,
       CAST(coalesce(sum(sales_units), 0) AS DECIMAL(20,4)) AS sellout_units,
       CAST(coalesce(sum(sales_amount), 0) AS DECIMAL(20,4)) AS sellout_amount,
       CAST(coalesce(sum(total_units), 0) AS DECIMAL(20,4)) AS inventory_units,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,4)) AS inventory_amount
FROM f GROUP BY ALL
