-- The weekly fact: product x store x week sums of current sales lines and
-- chosen stock lines that resolve to a product, a mapped store and a week.
WITH {current_lines}, {stock_choice},
lines AS (
  SELECT country, week_end, store_name, barcode, units AS sales_units, amount AS sales_amount,
         NULL::DECIMAL(20,4) AS store_units, NULL::DECIMAL(20,4) AS dc_units,
         NULL::DECIMAL(20,4) AS transit_units, NULL::DECIMAL(20,4) AS total_units
  FROM cur_sales
  UNION ALL
  SELECT country, week_end, store_name, barcode, NULL, NULL,
         store_units, dc_units, transit_units, total_units
  FROM chosen_stock),
stores AS (
  SELECT country, store_name, CAST(store_id_raw AS BIGINT) AS store_id FROM store_catalogue
  WHERE regexp_full_match(store_id_raw, '[0-9]+') AND CAST(store_id_raw AS BIGINT) > 0),
products AS (
  SELECT country, {norm_pm} AS barcode_norm, product_id FROM product_master),
resolved AS (
  SELECT l.*, st.store_id, p.product_id, c.time_id FROM lines l
  JOIN stores st ON st.country = l.country AND st.store_name = l.store_name
  JOIN products p ON p.country = l.country AND p.barcode_norm = {norm_l}
  JOIN calendar_days c ON c.day = l.week_end
  WHERE l.barcode IS DISTINCT FROM 'No Definido')
SELECT country, product_id, store_id, time_id,
       CAST(coalesce(sum(sales_units), 0) AS DECIMAL(20,4)) AS sales_units,
       CAST(coalesce(sum(sales_amount), 0) AS DECIMAL(20,4)) AS sales_amount,
       CAST(0 AS DECIMAL(20,4)) AS customer_sales_amount,
       CAST(coalesce(sum(store_units), 0) AS DECIMAL(20,4)) AS store_units,
       CAST(coalesce(sum(dc_units), 0) AS DECIMAL(20,4)) AS dc_units,
       CAST(coalesce(sum(transit_units), 0) AS DECIMAL(20,4)) AS transit_units,
       CAST(0 AS DECIMAL(20,4)) AS staple_units,
       CAST(coalesce(sum(total_units), 0) AS DECIMAL(20,4)) AS total_units,
       CAST(0 AS DECIMAL(20,4)) AS store_amount, CAST(0 AS DECIMAL(20,4)) AS dc_amount,
       CAST(0 AS DECIMAL(20,4)) AS transit_amount, CAST(0 AS DECIMAL(20,4)) AS staple_amount,
       CAST(0 AS DECIMAL(20,4)) AS total_amount
FROM resolved GROUP BY country, product_id, store_id, time_id
