-- Each product's share of its chain's weekly sales value.
WITH summed AS (SELECT product_id, store_id, time_id, CAST(sum(sales_units) AS DECIMAL(20,4)) AS sales_units, CAST(sum(sales_amount) AS DECIMAL(20,4)) AS sales_amount, CAST(sum(store_units) AS DECIMAL(20,4)) AS store_units FROM fact_history GROUP BY ALL), chains AS (SELECT store_id, max(chain_id) AS chain_id FROM store_master WHERE catalogue = 'CAT' AND store_id IS NOT NULL GROUP BY store_id),
cp AS (SELECT chain_id, time_id, product_id, CAST(sum(sales_amount) AS DECIMAL(20,4)) AS sales_amount
       FROM summed JOIN chains USING (store_id) GROUP BY ALL)
SELECT chain_id, time_id, product_id, sales_amount,
       CASE WHEN sum(sales_amount) OVER (PARTITION BY chain_id, time_id) <> 0
            THEN sales_amount::DOUBLE / (sum(sales_amount) OVER (PARTITION BY chain_id, time_id))::DOUBLE END AS share
FROM cp
