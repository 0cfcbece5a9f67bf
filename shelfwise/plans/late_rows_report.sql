-- Files, lines, landing times and lateness per extract period.
WITH l AS (
  SELECT 'sales' AS kind, country, period, file_name, landed_at,
         CAST(landed_at AT TIME ZONE 'UTC' AS DATE)
           - (CAST(strptime(split_part(period, '-W', 1) || '-' || split_part(period, '-W', 2) || '-7', '%G-%V-%u') AS DATE)) AS lateness
  FROM sellout_extract
  UNION ALL
  SELECT 'stock', country, period, file_name, landed_at,
         CAST(landed_at AT TIME ZONE 'UTC' AS DATE) - CAST(period AS DATE)
  FROM stock_extract)
SELECT kind, country, period, count(DISTINCT file_name) AS files, count(*) AS lines,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed,
       CAST(max(lateness) AS INTEGER) AS max_lateness, count(*) FILTER (WHERE lateness > 7) AS late_lines
FROM l GROUP BY ALL
