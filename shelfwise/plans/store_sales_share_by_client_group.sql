-- Each client group's share of a country's weekly sales value.
WITH s AS (SELECT store_id, min(chain_id) AS chain_id FROM store_master WHERE catalogue = 'CAT' GROUP BY ALL),
g AS (SELECT country, chain_id, min(client_group) AS client_group FROM chain_catalogue
      WHERE client_group IS NOT NULL GROUP BY ALL),
f AS (SELECT p.country, f.time_id, g.client_group, CAST(coalesce(sum(f.sales_amount), 0) AS DECIMAL(20,4)) AS sales_amount
      FROM fact_history f LEFT JOIN product_master p USING (product_id) LEFT JOIN s ON s.store_id = f.store_id
      LEFT JOIN g ON g.country = p.country AND g.chain_id = s.chain_id GROUP BY ALL)
SELECT *, CAST(sales_amount AS DOUBLE)
          / nullif(CAST(sum(sales_amount) OVER (PARTITION BY country, time_id) AS DOUBLE), 0) AS share
FROM f
