-- Published weeks that loading the extracts again would change.
WITH r AS ({refreshed_history}),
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
      FROM fact_history GROUP BY ALL),
k AS (SELECT p.country, r.time_id, o.product_id IS NULL AS added,
         coalesce(r.sales_units <> o.sales_units OR r.sales_amount <> o.sales_amount OR r.customer_sales_amount <> o.customer_sales_amount
         OR r.store_units <> o.store_units OR r.dc_units <> o.dc_units OR r.transit_units <> o.transit_units
         OR r.staple_units <> o.staple_units OR r.total_units <> o.total_units OR r.store_amount <> o.store_amount
         OR r.dc_amount <> o.dc_amount OR r.transit_amount <> o.transit_amount OR r.staple_amount <> o.staple_amount
         OR r.total_amount <> o.total_amount, false) AS changed,
         o.sales_units AS ub, r.sales_units AS ua, o.sales_amount AS ab, r.sales_amount AS aa
      FROM r LEFT JOIN o USING (product_id, store_id, time_id) LEFT JOIN product_master p ON p.product_id = r.product_id)
SELECT country, time_id, count(*) AS keys, count_if(added) AS added_keys, count_if(changed) AS changed_keys,
       CAST(coalesce(sum(ub), 0) AS DECIMAL(20,4)) AS units_before, CAST(coalesce(sum(ua), 0) AS DECIMAL(20,4)) AS units_after,
       CAST(coalesce(sum(ab), 0) AS DECIMAL(20,4)) AS amount_before, CAST(coalesce(sum(aa), 0) AS DECIMAL(20,4)) AS amount_after
FROM k GROUP BY ALL
