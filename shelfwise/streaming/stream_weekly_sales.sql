-- Final state: current sales lines summed per country, week, store and normalized barcode.
WITH {current_lines}
SELECT country, week_end, store_name, {norm_barcode} AS barcode,
       CAST(coalesce(sum(units), 0) AS DECIMAL(20,4)) AS units,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(20,4)) AS amount
FROM cur_sales GROUP BY 1, 2, 3, 4
