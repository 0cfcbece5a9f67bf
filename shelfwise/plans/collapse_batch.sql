-- One row per batch and fact key, measures summed with nulls as 0.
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
FROM fact_redelivery GROUP BY batch_id, product_id, store_id, time_id
