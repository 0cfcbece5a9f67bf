-- Days without a stock snapshot per chain over the half-year, and the longest gap.
WITH {current_lines},
chains AS (SELECT DISTINCT country, chain FROM cur_stock),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2024-07-01', INTERVAL 1 DAY) t(d)),
rep AS (SELECT DISTINCT country, chain, stock_date AS day FROM cur_stock
        WHERE stock_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'),
grid AS (SELECT c.country, c.chain, d.day,
                EXISTS (SELECT 1 FROM rep r WHERE r.country = c.country AND r.chain IS NOT DISTINCT FROM c.chain
                        AND r.day = d.day) AS hit
         FROM chains c, days d),
runs AS (SELECT *, sum(CASE WHEN hit THEN 1 ELSE 0 END) OVER (PARTITION BY country, chain ORDER BY day) AS grp FROM grid)
SELECT country, chain, CAST(sum(CASE WHEN hit THEN 1 ELSE 0 END) AS INTEGER) AS reported_days,
       CAST(182 - sum(CASE WHEN hit THEN 1 ELSE 0 END) AS INTEGER) AS missing_days,
       CAST(coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM runs r2
                       WHERE r2.country = runs.country AND r2.chain IS NOT DISTINCT FROM runs.chain AND NOT r2.hit
                       GROUP BY r2.grp)), 0) AS INTEGER) AS longest_gap
FROM runs GROUP BY country, chain
