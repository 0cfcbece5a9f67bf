-- Good current sales lines, typed.
WITH f AS (
  SELECT country, period, file_name FROM (
    SELECT country, period, file_name, row_number() OVER (PARTITION BY country, period
           ORDER BY landed_at DESC, file_name DESC) AS rn
    FROM (SELECT country, period, file_name, max(landed_at) AS landed_at FROM sellout_extract GROUP BY ALL))
  WHERE rn = 1),
x AS (
  SELECT s.*, CAST(try_strptime(string_split(week_label, ' ')[3], '%d-%m-%Y') AS DATE) AS ws,
         CAST(try_strptime(string_split(week_label, ' ')[-1], '%d-%m-%Y') AS DATE) AS we,
         TRY_CAST(replace(units, ',', '') AS DECIMAL(20,4)) AS u,
         TRY_CAST(replace(amount, ',', '') AS DECIMAL(20,4)) AS a
  FROM sellout_extract s JOIN f USING (country, period, file_name))
SELECT country, file_name, landed_at, ws AS week_start, we AS week_end, chain, sub_chain, chain_code,
       store_name, barcode, u AS units, a AS amount
FROM x WHERE we IS NOT NULL
  AND NOT (units IS NOT NULL AND units <> '' AND u IS NULL)
  AND NOT (amount IS NOT NULL AND amount <> '' AND a IS NULL)
