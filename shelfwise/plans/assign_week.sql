-- Each readable stock date with the sales week containing it.
WITH {current_lines},
weeks AS (SELECT DISTINCT country, week_start, week_end FROM cur_sales
          WHERE week_start IS NOT NULL AND week_end IS NOT NULL),
d AS (SELECT DISTINCT country, stock_date FROM cur_stock WHERE stock_date IS NOT NULL)
SELECT d.country, d.stock_date, w.week_start, w.week_end FROM d
LEFT JOIN weeks w ON w.country = d.country AND d.stock_date BETWEEN w.week_start AND w.week_end
