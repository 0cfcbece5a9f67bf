-- Weekly sell-out per chain (stores without a chain form the null chain).
WITH summed AS (SELECT product_id, store_id, time_id, CAST(sum(sales_units) AS DECIMAL(20,4)) AS sales_units, CAST(sum(sales_amount) AS DECIMAL(20,4)) AS sales_amount, CAST(sum(store_units) AS DECIMAL(20,4)) AS store_units FROM fact_history GROUP BY ALL), chains AS (SELECT store_id, max(chain_id) AS chain_id FROM store_master WHERE catalogue = 'CAT' AND store_id IS NOT NULL GROUP BY store_id)
SELECT c.chain_id, s.time_id, CAST(sum(sales_units) AS DECIMAL(20,4)) AS sales_units,
       CAST(sum(sales_amount) AS DECIMAL(20,4)) AS sales_amount,
       count(DISTINCT CASE WHEN sales_units > 0 THEN s.store_id END) AS stores,
       count(DISTINCT CASE WHEN sales_units > 0 THEN product_id END) AS products
FROM summed s LEFT JOIN chains c USING (store_id) GROUP BY ALL
