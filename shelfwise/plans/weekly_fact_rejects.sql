-- Lines of the weekly load that do not reach the fact, with the first failing reason.
WITH {current_lines}, {stock_choice},
lines AS (
  SELECT country, week_end, store_name, barcode, units AS sales_units, amount AS sales_amount,
         NULL::DECIMAL(20,4) AS store_units, NULL::DECIMAL(20,4) AS dc_units,
         NULL::DECIMAL(20,4) AS transit_units, NULL::DECIMAL(20,4) AS total_units
  FROM cur_sales
  UNION ALL
  SELECT country, week_end, store_name, barcode, NULL, NULL, store_units, dc_units, transit_units, total_units
  FROM chosen_stock),
cat AS (SELECT country, store_name,
               CASE WHEN regexp_full_match(store_id_raw, '[0-9]+') AND TRY_CAST(store_id_raw AS BIGINT) > 0
                    THEN TRY_CAST(store_id_raw AS BIGINT) END AS store_id
        FROM store_catalogue),
products AS (SELECT country, {norm_pm} AS barcode_norm, product_id FROM product_master),
r AS (
  SELECT l.*, c.store_id,
         EXISTS (SELECT 1 FROM products p WHERE p.country = l.country AND p.barcode_norm = {norm_l}) AS has_product,
         EXISTS (SELECT 1 FROM calendar_days d WHERE d.day = l.week_end) AS has_day
  FROM lines l LEFT JOIN cat c ON c.country = l.country AND c.store_name = l.store_name),
why AS (
  SELECT *, CASE WHEN barcode IS NOT DISTINCT FROM 'No Definido' THEN 'undefined_barcode'
                 WHEN NOT has_product THEN 'unknown_product'
                 WHEN store_id IS NULL THEN 'unmapped_store'
                 WHEN NOT has_day THEN 'date_not_in_calendar' END AS reason
  FROM r)
SELECT country, week_end, store_name, barcode, reason,
       CAST(coalesce(sum(sales_units), 0) AS DECIMAL(20,4)) AS sales_units,
       CAST(coalesce(sum(sales_amount), 0) AS DECIMAL(20,4)) AS sales_amount,
       CAST(coalesce(sum(store_units), 0) AS DECIMAL(20,4)) AS store_units,
       CAST(coalesce(sum(dc_units), 0) AS DECIMAL(20,4)) AS dc_units,
       CAST(coalesce(sum(transit_units), 0) AS DECIMAL(20,4)) AS transit_units,
       CAST(coalesce(sum(total_units), 0) AS DECIMAL(20,4)) AS total_units
FROM why WHERE reason IS NOT NULL GROUP BY ALL
