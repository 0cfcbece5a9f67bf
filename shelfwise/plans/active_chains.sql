-- Sales weeks and the chains selling in each.
WITH {current_lines}
SELECT country, min(week_start) AS week_start, week_end, chain, count(*) AS lines
FROM cur_sales WHERE week_end IS NOT NULL GROUP BY country, week_end, chain
