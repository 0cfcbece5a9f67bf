-- The weekly load merged into the published history under the restatement rules.
WITH f AS ({weekly_fact}),
o AS (SELECT product_id, store_id, time_id,
             CAST(coalesce(sum(sales_units), 0) AS DECIMAL(20,4)) AS sales_units,
             CAST(coalesce(sum(sales_amount), 0) AS DECIMAL(20,4)) AS sales_amount,
             CAST(coalesce(sum(customer_sales_amount), 0) AS DECIMAL(20,4)) AS customer_sales_amount,
             CAST(coalesce(sum(store_units), 0) AS DECIMAL(20,4)) AS store_units,
             CAST(coalesce(sum(dc_units), 0) AS DECIMAL(20,4)) AS dc_units,
             CAST(coalesce(sum(transit_units), 0) AS DECIMAL(20,4)) AS transit_units,
             CAST(coalesce(sum(staple_units), 0) AS DECIMAL(20,4)) AS staple_units,
             CAST(coalesce(sum(total_units), 0) AS DECIMAL(20,4)) AS total_units,
             CAST(coalesce(sum(store_amount), 0) AS DECIMAL(20,4)) AS store_amount,
             CAST(coalesce(sum(dc_amount), 0) AS DECIMAL(20,4)) AS dc_amount,
             CAST(coalesce(sum(transit_amount), 0) AS DECIMAL(20,4)) AS transit_amount,
             CAST(coalesce(sum(staple_amount), 0) AS DECIMAL(20,4)) AS staple_amount,
             CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,4)) AS total_amount
      FROM fact_history GROUP BY ALL)
SELECT coalesce(n.product_id, o.product_id) AS product_id, coalesce(n.store_id, o.store_id) AS store_id,
       coalesce(n.time_id, o.time_id) AS time_id,
       CASE WHEN n.product_id IS NOT NULL THEN n.sales_units ELSE o.sales_units END AS sales_units,
       CASE WHEN n.product_id IS NOT NULL THEN n.sales_amount ELSE o.sales_amount END AS sales_amount,
       CASE WHEN n.product_id IS NOT NULL THEN n.customer_sales_amount ELSE o.customer_sales_amount END AS customer_sales_amount,
       CAST(CASE WHEN n.product_id IS NOT NULL AND n.store_units <> 0 THEN n.store_units WHEN o.product_id IS NOT NULL THEN o.store_units ELSE 0 END AS DECIMAL(20,4)) AS store_units,
       CAST(CASE WHEN n.product_id IS NOT NULL AND n.dc_units <> 0 THEN n.dc_units WHEN o.product_id IS NOT NULL THEN o.dc_units ELSE 0 END AS DECIMAL(20,4)) AS dc_units,
       CAST(CASE WHEN n.product_id IS NOT NULL AND n.transit_units <> 0 THEN n.transit_units WHEN o.product_id IS NOT NULL THEN o.transit_units ELSE 0 END AS DECIMAL(20,4)) AS transit_units,
       CAST(CASE WHEN n.product_id IS NOT NULL AND n.staple_units <> 0 THEN n.staple_units WHEN o.product_id IS NOT NULL THEN o.staple_units ELSE 0 END AS DECIMAL(20,4)) AS staple_units,
       CAST(CASE WHEN n.product_id IS NOT NULL AND n.total_units <> 0 THEN n.total_units WHEN o.product_id IS NOT NULL THEN o.total_units ELSE 0 END AS DECIMAL(20,4)) AS total_units,
       CAST(CASE WHEN n.product_id IS NOT NULL AND n.store_amount <> 0 THEN n.store_amount WHEN o.product_id IS NOT NULL THEN o.store_amount ELSE 0 END AS DECIMAL(20,4)) AS store_amount,
       CAST(CASE WHEN n.product_id IS NOT NULL AND n.dc_amount <> 0 THEN n.dc_amount WHEN o.product_id IS NOT NULL THEN o.dc_amount ELSE 0 END AS DECIMAL(20,4)) AS dc_amount,
       CAST(CASE WHEN n.product_id IS NOT NULL AND n.transit_amount <> 0 THEN n.transit_amount WHEN o.product_id IS NOT NULL THEN o.transit_amount ELSE 0 END AS DECIMAL(20,4)) AS transit_amount,
       CAST(CASE WHEN n.product_id IS NOT NULL AND n.staple_amount <> 0 THEN n.staple_amount WHEN o.product_id IS NOT NULL THEN o.staple_amount ELSE 0 END AS DECIMAL(20,4)) AS staple_amount,
       CAST(CASE WHEN n.product_id IS NOT NULL AND n.total_amount <> 0 THEN n.total_amount WHEN o.product_id IS NOT NULL THEN o.total_amount ELSE 0 END AS DECIMAL(20,4)) AS total_amount
FROM o FULL OUTER JOIN f n ON o.product_id = n.product_id AND o.store_id = n.store_id AND o.time_id = n.time_id
