-- Files holding exactly repeated lines.
WITH s AS (SELECT file_name, sum(n)::BIGINT AS lines, count(*) AS distinct_lines
           FROM (SELECT *, count(*) AS n FROM sellout_extract GROUP BY ALL) GROUP BY file_name),
k AS (SELECT file_name, sum(n)::BIGINT AS lines, count(*) AS distinct_lines
      FROM (SELECT *, count(*) AS n FROM stock_extract GROUP BY ALL) GROUP BY file_name)
SELECT 'sales' AS kind, file_name, lines, distinct_lines, lines - distinct_lines AS repeats FROM s WHERE lines > distinct_lines
UNION ALL
SELECT 'stock', file_name, lines, distinct_lines, lines - distinct_lines FROM k WHERE lines > distinct_lines
