-- First and last selling week of each store and its number of selling weeks.
WITH summed AS (SELECT product_id, store_id, time_id, CAST(sum(sales_units) AS DECIMAL(20,4)) AS sales_units, CAST(sum(sales_amount) AS DECIMAL(20,4)) AS sales_amount, CAST(sum(store_units) AS DECIMAL(20,4)) AS store_units FROM fact_history GROUP BY ALL), chains AS (SELECT store_id, max(chain_id) AS chain_id FROM store_master WHERE catalogue = 'CAT' AND store_id IS NOT NULL GROUP BY store_id)
SELECT store_id, min(time_id) AS first_time_id, max(time_id) AS last_time_id,
       CAST(count(DISTINCT time_id) AS INTEGER) AS active_weeks
FROM summed WHERE sales_units > 0 GROUP BY store_id
