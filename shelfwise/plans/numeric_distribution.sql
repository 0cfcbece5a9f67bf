-- Share of a chain's selling stores that sold each product in a week.
WITH summed AS (SELECT product_id, store_id, time_id, CAST(sum(sales_units) AS DECIMAL(20,4)) AS sales_units, CAST(sum(sales_amount) AS DECIMAL(20,4)) AS sales_amount, CAST(sum(store_units) AS DECIMAL(20,4)) AS store_units FROM fact_history GROUP BY ALL), chains AS (SELECT store_id, max(chain_id) AS chain_id FROM store_master WHERE catalogue = 'CAT' AND store_id IS NOT NULL GROUP BY store_id),
s AS (SELECT * FROM summed JOIN chains USING (store_id) WHERE sales_units > 0),
p AS (SELECT chain_id, time_id, product_id, count(DISTINCT store_id) AS selling_stores FROM s GROUP BY ALL),
c AS (SELECT chain_id, time_id, count(DISTINCT store_id) AS chain_stores FROM s GROUP BY ALL)
SELECT p.chain_id, p.time_id, p.product_id, selling_stores, chain_stores,
       selling_stores::DOUBLE / chain_stores AS distribution
FROM p JOIN c USING (chain_id, time_id)
