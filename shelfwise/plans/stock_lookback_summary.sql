-- Per country, week and chain: whether it sold and which snapshot stood for the week.
WITH {current_lines}, {stock_choice},
cw AS (SELECT country, week_end, chain FROM sold UNION SELECT country, week_end, chain FROM end_chains),
cnt AS (SELECT country, week_end, chain, count(*) AS lines FROM chosen_stock GROUP BY ALL)
SELECT cw.country, cw.week_end, cw.chain,
       EXISTS (SELECT 1 FROM sold s WHERE s.country = cw.country AND s.week_end = cw.week_end
               AND s.chain IS NOT DISTINCT FROM cw.chain) AS has_sales,
       c.stock_date, CAST(cw.week_end - c.stock_date AS INTEGER) AS days_back,
       coalesce(n.lines, 0) AS lines
FROM cw LEFT JOIN choice c ON c.country = cw.country AND c.week_end = cw.week_end
  AND c.chain IS NOT DISTINCT FROM cw.chain
LEFT JOIN cnt n ON n.country = cw.country AND n.week_end = cw.week_end
  AND n.chain IS NOT DISTINCT FROM cw.chain
