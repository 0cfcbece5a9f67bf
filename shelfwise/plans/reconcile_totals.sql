-- Per country, week and measure: source totals against totals after the store join and barcode filter.
WITH {current_lines}, {stock_choice},
lines AS (
  SELECT country, week_end, store_name, barcode, units AS sales_units, amount AS sales_amount,
         NULL::DECIMAL(20,4) AS store_units, NULL::DECIMAL(20,4) AS dc_units,
         NULL::DECIMAL(20,4) AS transit_units, NULL::DECIMAL(20,4) AS total_units
  FROM cur_sales
  UNION ALL
  SELECT country, week_end, store_name, barcode, NULL, NULL, store_units, dc_units, transit_units, total_units
  FROM chosen_stock),
src AS (SELECT country, week_end, sum(sales_units) AS sales_units, sum(sales_amount) AS sales_amount,
               sum(store_units) AS store_units, sum(dc_units) AS dc_units, sum(transit_units) AS transit_units,
               sum(total_units) AS total_units FROM lines GROUP BY ALL),
j AS (SELECT l.country, l.week_end, sum(sales_units) AS sales_units, sum(sales_amount) AS sales_amount,
             sum(store_units) AS store_units, sum(dc_units) AS dc_units, sum(transit_units) AS transit_units,
             sum(total_units) AS total_units
      FROM lines l LEFT JOIN store_catalogue c ON c.country = l.country AND c.store_name = l.store_name
      WHERE l.barcode IS DISTINCT FROM 'No Definido' GROUP BY ALL),
su AS (SELECT * FROM src UNPIVOT INCLUDE NULLS (source FOR measure IN (sales_units, sales_amount, store_units, dc_units, transit_units, total_units))),
ju AS (SELECT * FROM j UNPIVOT INCLUDE NULLS (joined FOR measure IN (sales_units, sales_amount, store_units, dc_units, transit_units, total_units)))
SELECT su.country, su.week_end, su.measure,
       CAST(coalesce(su.source, 0) AS DECIMAL(20,4)) AS source,
       CAST(coalesce(ju.joined, 0) AS DECIMAL(20,4)) AS joined,
       CAST(coalesce(ju.joined, 0) - coalesce(su.source, 0) AS DECIMAL(20,4)) AS difference,
       coalesce(ju.joined, 0) = coalesce(su.source, 0) AS equal
FROM su LEFT JOIN ju ON ju.country = su.country AND ju.week_end IS NOT DISTINCT FROM su.week_end
  AND ju.measure = su.measure
