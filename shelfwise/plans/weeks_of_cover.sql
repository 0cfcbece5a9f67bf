-- Weeks of in-store stock at the last four weeks' average sales.
WITH summed AS (SELECT product_id, store_id, time_id, CAST(sum(sales_units) AS DECIMAL(20,4)) AS sales_units, CAST(sum(sales_amount) AS DECIMAL(20,4)) AS sales_amount, CAST(sum(store_units) AS DECIMAL(20,4)) AS store_units FROM fact_history GROUP BY ALL), chains AS (SELECT store_id, max(chain_id) AS chain_id FROM store_master WHERE catalogue = 'CAT' AND store_id IS NOT NULL GROUP BY store_id),
d AS (SELECT *, CAST(strptime(CAST(time_id AS VARCHAR), '%Y%m%d') AS DATE) AS day FROM summed)
SELECT a.product_id, a.store_id, a.time_id, a.store_units,
       coalesce(sum(b.sales_units), 0)::DOUBLE / 4 AS avg_sales,
       CASE WHEN coalesce(sum(b.sales_units), 0) > 0
            THEN a.store_units::DOUBLE / (coalesce(sum(b.sales_units), 0)::DOUBLE / 4) END AS cover
FROM d a LEFT JOIN d b ON a.product_id = b.product_id AND a.store_id = b.store_id
  AND b.day IN (a.day, a.day - 7, a.day - 14, a.day - 21)
GROUP BY a.product_id, a.store_id, a.time_id, a.store_units
