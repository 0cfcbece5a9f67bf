-- Per batch: lines, keys, keys already published, new keys, repeated keys,
-- null-sales lines and zero-stock lines.
WITH k AS (
  SELECT batch_id, product_id, store_id, time_id, max(delivered_at) AS delivered_at,
         count(*) AS n, count(*) FILTER (WHERE sales_units IS NULL) AS null_sales,
         count(*) FILTER (WHERE store_units = 0) AS zero_stock
  FROM fact_redelivery GROUP BY ALL),
h AS (SELECT DISTINCT product_id, store_id, time_id FROM fact_history)
SELECT batch_id, max(delivered_at) AS delivered_at, sum(n)::BIGINT AS lines, count(*) AS keys,
       count(*) FILTER (WHERE h.product_id IS NOT NULL) AS keys_in_history,
       count(*) FILTER (WHERE h.product_id IS NULL) AS keys_new,
       count(*) FILTER (WHERE n > 1) AS repeated_keys,
       sum(null_sales)::BIGINT AS null_sales_lines, sum(zero_stock)::BIGINT AS zero_stock_lines
FROM k LEFT JOIN h USING (product_id, store_id, time_id)
GROUP BY batch_id
