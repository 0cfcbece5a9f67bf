-- History after applying every re-delivered batch in delivery order: sales and
-- currency from the last batch holding the key, each stock measure from the last
-- batch where it is not 0, else the history, else 0.
WITH h AS (
  SELECT product_id, store_id, time_id, max(currency_id) AS currency_id,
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
  FROM fact_history GROUP BY product_id, store_id, time_id),
b AS (
  SELECT batch_id, max(delivered_at) AS delivered_at, product_id, store_id, time_id,
         max(currency_id) AS currency_id,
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
  FROM fact_redelivery GROUP BY batch_id, product_id, store_id, time_id),
o AS (SELECT batch_id, dense_rank() OVER (ORDER BY delivered_at, batch_id) AS ord
      FROM (SELECT batch_id, max(delivered_at) AS delivered_at FROM fact_redelivery GROUP BY batch_id)),
u AS (
  SELECT b.product_id, b.store_id, b.time_id, o.ord, b.currency_id, NULL AS h_currency_id,
         sales_units, sales_amount, customer_sales_amount, store_units, dc_units, transit_units, staple_units, total_units, store_amount, dc_amount, transit_amount, staple_amount, total_amount, NULL AS h_sales_units, NULL AS h_sales_amount, NULL AS h_customer_sales_amount, NULL AS h_store_units, NULL AS h_dc_units, NULL AS h_transit_units, NULL AS h_staple_units, NULL AS h_total_units, NULL AS h_store_amount, NULL AS h_dc_amount, NULL AS h_transit_amount, NULL AS h_staple_amount, NULL AS h_total_amount
  FROM b JOIN o USING (batch_id)
  UNION ALL
  SELECT product_id, store_id, time_id, 0, NULL, currency_id,
         NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, sales_units AS h_sales_units, sales_amount AS h_sales_amount, customer_sales_amount AS h_customer_sales_amount, store_units AS h_store_units, dc_units AS h_dc_units, transit_units AS h_transit_units, staple_units AS h_staple_units, total_units AS h_total_units, store_amount AS h_store_amount, dc_amount AS h_dc_amount, transit_amount AS h_transit_amount, staple_amount AS h_staple_amount, total_amount AS h_total_amount
  FROM h),
k AS (SELECT *, max(ord) OVER (PARTITION BY product_id, store_id, time_id) AS last_ord FROM u)
SELECT product_id, store_id, time_id,
       coalesce(max(currency_id) FILTER (WHERE ord = last_ord AND ord > 0), max(h_currency_id)) AS currency_id,
       coalesce(max(sales_units) FILTER (WHERE ord = last_ord), max(h_sales_units)) AS sales_units,
       coalesce(max(sales_amount) FILTER (WHERE ord = last_ord), max(h_sales_amount)) AS sales_amount,
       coalesce(max(customer_sales_amount) FILTER (WHERE ord = last_ord), max(h_customer_sales_amount)) AS customer_sales_amount,
       CAST(coalesce(arg_max(store_units, ord) FILTER (WHERE ord > 0 AND store_units <> 0), max(h_store_units), 0) AS DECIMAL(20,4)) AS store_units,
       CAST(coalesce(arg_max(dc_units, ord) FILTER (WHERE ord > 0 AND dc_units <> 0), max(h_dc_units), 0) AS DECIMAL(20,4)) AS dc_units,
       CAST(coalesce(arg_max(transit_units, ord) FILTER (WHERE ord > 0 AND transit_units <> 0), max(h_transit_units), 0) AS DECIMAL(20,4)) AS transit_units,
       CAST(coalesce(arg_max(staple_units, ord) FILTER (WHERE ord > 0 AND staple_units <> 0), max(h_staple_units), 0) AS DECIMAL(20,4)) AS staple_units,
       CAST(coalesce(arg_max(total_units, ord) FILTER (WHERE ord > 0 AND total_units <> 0), max(h_total_units), 0) AS DECIMAL(20,4)) AS total_units,
       CAST(coalesce(arg_max(store_amount, ord) FILTER (WHERE ord > 0 AND store_amount <> 0), max(h_store_amount), 0) AS DECIMAL(20,4)) AS store_amount,
       CAST(coalesce(arg_max(dc_amount, ord) FILTER (WHERE ord > 0 AND dc_amount <> 0), max(h_dc_amount), 0) AS DECIMAL(20,4)) AS dc_amount,
       CAST(coalesce(arg_max(transit_amount, ord) FILTER (WHERE ord > 0 AND transit_amount <> 0), max(h_transit_amount), 0) AS DECIMAL(20,4)) AS transit_amount,
       CAST(coalesce(arg_max(staple_amount, ord) FILTER (WHERE ord > 0 AND staple_amount <> 0), max(h_staple_amount), 0) AS DECIMAL(20,4)) AS staple_amount,
       CAST(coalesce(arg_max(total_amount, ord) FILTER (WHERE ord > 0 AND total_amount <> 0), max(h_total_amount), 0) AS DECIMAL(20,4)) AS total_amount
FROM k GROUP BY product_id, store_id, time_id
