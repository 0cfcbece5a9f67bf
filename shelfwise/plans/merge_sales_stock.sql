-- Sales next to chosen stock per country, week, chain, store and barcode.
WITH {current_lines}, {stock_choice},
u AS (
  SELECT country, week_end, chain, store_name, barcode, sub_chain, units AS su, amount AS sa,
         NULL::DECIMAL(20,4) AS st, NULL::DECIMAL(20,4) AS dc, NULL::DECIMAL(20,4) AS tr,
         NULL::DECIMAL(20,4) AS tt FROM cur_sales
  UNION ALL
  SELECT country, week_end, chain, store_name, barcode, sub_chain, NULL, NULL,
         store_units, dc_units, transit_units, total_units FROM chosen_stock)
SELECT country, week_end, chain, store_name, barcode, min(sub_chain) AS sub_chain,
       CAST(coalesce(sum(su), 0) AS DECIMAL(20,4)) AS sales_units,
       CAST(coalesce(sum(sa), 0) AS DECIMAL(20,4)) AS sales_amount,
       CAST(coalesce(sum(st), 0) AS DECIMAL(20,4)) AS store_units,
       CAST(coalesce(sum(dc), 0) AS DECIMAL(20,4)) AS dc_units,
       CAST(coalesce(sum(tr), 0) AS DECIMAL(20,4)) AS transit_units,
       CAST(coalesce(sum(tt), 0) AS DECIMAL(20,4)) AS total_units
FROM u GROUP BY country, week_end, chain, store_name, barcode
