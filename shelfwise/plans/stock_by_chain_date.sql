-- In-store units per country, week, chain and chosen snapshot date.
WITH {current_lines}, {stock_choice}
SELECT country, week_end, chain, stock_date, CAST(sum(store_units) AS DECIMAL(20,4)) AS store_units,
       count(*) AS lines
FROM chosen_stock GROUP BY ALL
