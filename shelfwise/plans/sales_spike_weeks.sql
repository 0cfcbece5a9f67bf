-- Product-store weeks more than three standard deviations above the mean.
WITH summed AS (SELECT product_id, store_id, time_id, CAST(sum(sales_units) AS DECIMAL(20,4)) AS sales_units, CAST(sum(sales_amount) AS DECIMAL(20,4)) AS sales_amount, CAST(sum(store_units) AS DECIMAL(20,4)) AS store_units FROM fact_history GROUP BY ALL), chains AS (SELECT store_id, max(chain_id) AS chain_id FROM store_master WHERE catalogue = 'CAT' AND store_id IS NOT NULL GROUP BY store_id),
st AS (SELECT *, count(*) OVER w AS n, avg(sales_units::DOUBLE) OVER w AS mean_units,
              stddev_pop(sales_units::DOUBLE) OVER w AS std_units
       FROM summed WINDOW w AS (PARTITION BY product_id, store_id))
SELECT product_id, store_id, time_id, sales_units, mean_units, std_units FROM st
WHERE n >= 4 AND std_units > 0 AND sales_units::DOUBLE > mean_units + 3 * std_units
