-- Each chain's weekly sales value against the week before.
WITH summed AS (SELECT product_id, store_id, time_id, CAST(sum(sales_units) AS DECIMAL(20,4)) AS sales_units, CAST(sum(sales_amount) AS DECIMAL(20,4)) AS sales_amount, CAST(sum(store_units) AS DECIMAL(20,4)) AS store_units FROM fact_history GROUP BY ALL), chains AS (SELECT store_id, max(chain_id) AS chain_id FROM store_master WHERE catalogue = 'CAT' AND store_id IS NOT NULL GROUP BY store_id),
cw AS (SELECT chain_id, time_id, CAST(sum(sales_amount) AS DECIMAL(20,4)) AS sales_amount,
              CAST(strptime(CAST(time_id AS VARCHAR), '%Y%m%d') AS DATE) AS day
       FROM summed JOIN chains USING (store_id) GROUP BY chain_id, time_id)
SELECT a.chain_id, a.time_id, a.sales_amount, b.sales_amount AS prev_amount,
       CASE WHEN b.sales_amount <> 0 THEN (a.sales_amount - b.sales_amount)::DOUBLE / b.sales_amount::DOUBLE END AS change
FROM cw a LEFT JOIN cw b ON a.chain_id = b.chain_id AND b.day = a.day - 7
