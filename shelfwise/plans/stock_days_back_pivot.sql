-- In-store units of the chosen snapshot per country, week and chain, by days back.
WITH {current_lines}, {stock_choice},
b AS (SELECT country, week_end, chain, CAST(week_end - stock_date AS INTEGER) AS days_back,
             CAST(sum(store_units) AS DECIMAL(20,4)) AS store_units
      FROM chosen_stock GROUP BY ALL)
SELECT country, week_end, chain,
       max(store_units) FILTER (WHERE days_back = 0) AS d0, max(store_units) FILTER (WHERE days_back = 1) AS d1,
       max(store_units) FILTER (WHERE days_back = 2) AS d2, max(store_units) FILTER (WHERE days_back = 3) AS d3,
       max(store_units) FILTER (WHERE days_back = 4) AS d4, max(store_units) FILTER (WHERE days_back = 5) AS d5,
       max(store_units) FILTER (WHERE days_back = 6) AS d6
FROM b GROUP BY country, week_end, chain
