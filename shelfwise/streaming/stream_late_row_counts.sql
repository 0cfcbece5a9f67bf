-- Final state: lines and late lines per country and UTC landing day.
WITH l AS (
  SELECT country, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landed_day, 1 AS s, 0 AS k,
         CAST(landed_at AT TIME ZONE 'UTC' AS DATE)
           - CAST(strptime(split_part(period, '-W', 1) || '-' || split_part(period, '-W', 2) || '-7', '%G-%V-%u') AS DATE) AS lateness
  FROM sellout_extract
  UNION ALL
  SELECT country, CAST(landed_at AT TIME ZONE 'UTC' AS DATE), 0, 1,
         CAST(landed_at AT TIME ZONE 'UTC' AS DATE) - CAST(period AS DATE)
  FROM stock_extract)
SELECT country, landed_day, sum(s)::BIGINT AS sales_lines, sum(k)::BIGINT AS stock_lines,
       count(*) FILTER (WHERE lateness > 7) AS late_lines
FROM l GROUP BY ALL
