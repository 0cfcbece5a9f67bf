-- Client group x ISO week cross-tab of final inventory with row, column and grand totals.
WITH c AS ({compare}),
cells AS (SELECT client_group, CASE WHEN iso_year = 2024 THEN iso_week ELSE 0 END AS iso_week, sum(final_units) AS v
          FROM c GROUP BY ALL),
rowsum AS (SELECT client_group, sum(v) AS total FROM cells GROUP BY ALL),
allw AS (SELECT 'All' AS client_group, iso_week, sum(v) AS v FROM cells GROUP BY ALL),
both_ AS (SELECT * FROM cells UNION ALL SELECT * FROM allw),
tot AS (SELECT * FROM rowsum UNION ALL SELECT 'All', sum(v) FROM cells)
SELECT b.client_group,
       {week_cols},
       CAST(t.total AS DECIMAL(20,4)) AS total
FROM both_ b JOIN tot t USING (client_group)
GROUP BY b.client_group, t.total
