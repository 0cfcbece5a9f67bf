-- Units sold against units sold plus units left in store.
WITH summed AS (SELECT product_id, store_id, time_id, CAST(sum(sales_units) AS DECIMAL(20,4)) AS sales_units, CAST(sum(sales_amount) AS DECIMAL(20,4)) AS sales_amount, CAST(sum(store_units) AS DECIMAL(20,4)) AS store_units FROM fact_history GROUP BY ALL), chains AS (SELECT store_id, max(chain_id) AS chain_id FROM store_master WHERE catalogue = 'CAT' AND store_id IS NOT NULL GROUP BY store_id),
cp AS (SELECT chain_id, product_id, time_id, CAST(sum(sales_units) AS DECIMAL(20,4)) AS sales_units,
              CAST(sum(store_units) AS DECIMAL(20,4)) AS store_units
       FROM summed JOIN chains USING (store_id) GROUP BY ALL)
SELECT *, CASE WHEN sales_units + store_units > 0
               THEN sales_units::DOUBLE / (sales_units + store_units)::DOUBLE END AS sell_through
FROM cp
