-- Sales per country and chain by reporting week (the vendor's week plus one).
WITH {current_lines}
SELECT country, chain, CAST(isoyear(week_end + 7) AS INTEGER) AS business_year,
       CAST(week(week_end + 7) AS INTEGER) AS business_week,
       CAST(coalesce(sum(units), 0) AS DECIMAL(20,4)) AS units,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(20,4)) AS amount, count(*) AS lines
FROM cur_sales WHERE week_end IS NOT NULL GROUP BY ALL
