-- Requested sales weeks and stock dates for which a country delivered nothing.
WITH c AS (SELECT DISTINCT country FROM chain_catalogue),
sp AS (SELECT printf('%d-W%02d', isoyear(d), week(d)) AS period
       FROM range(DATE '2024-01-01', DATE '2024-06-30', INTERVAL 7 DAY) t(d)),
kp AS (SELECT strftime(d, '%Y-%m-%d') AS period
       FROM range(DATE '2024-01-01', DATE '2024-07-01', INTERVAL 1 DAY) t(d)),
e AS (SELECT 'sales' AS kind, country, period FROM c, sp
      UNION ALL SELECT 'stock', country, period FROM c, kp)
SELECT * FROM e
WHERE NOT EXISTS (SELECT 1 FROM sellout_extract x WHERE e.kind = 'sales' AND x.country = e.country AND x.period = e.period)
  AND NOT EXISTS (SELECT 1 FROM stock_extract x WHERE e.kind = 'stock' AND x.country = e.country AND x.period = e.period)
