-- Lines and summed stock per country, chain and snapshot date of the current files.
WITH {current_lines}
SELECT country, chain, stock_date, count(*) AS lines, CAST(sum(store_units) AS DECIMAL(20,4)) AS store_units,
       CAST(sum(dc_units) AS DECIMAL(20,4)) AS dc_units, CAST(sum(transit_units) AS DECIMAL(20,4)) AS transit_units,
       CAST(sum(total_units) AS DECIMAL(20,4)) AS total_units
FROM cur_stock GROUP BY ALL
