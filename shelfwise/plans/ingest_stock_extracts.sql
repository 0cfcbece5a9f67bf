-- Good current stock lines, typed.
WITH f AS (
  SELECT country, period, file_name FROM (
    SELECT country, period, file_name, row_number() OVER (PARTITION BY country, period
           ORDER BY landed_at DESC, file_name DESC) AS rn
    FROM (SELECT country, period, file_name, max(landed_at) AS landed_at FROM stock_extract GROUP BY ALL))
  WHERE rn = 1),
x AS (
  SELECT s.*, CAST(try_strptime(stock_date, '%d-%m-%Y') AS DATE) AS d,
         TRY_CAST(replace(store_units, ',', '') AS DECIMAL(20,4)) AS su,
         TRY_CAST(replace(dc_units, ',', '') AS DECIMAL(20,4)) AS du,
         TRY_CAST(replace(transit_units, ',', '') AS DECIMAL(20,4)) AS tu,
         TRY_CAST(replace(total_units, ',', '') AS DECIMAL(20,4)) AS ttu
  FROM stock_extract s JOIN f USING (country, period, file_name))
SELECT country, file_name, landed_at, d AS stock_date, chain_code, chain, sub_chain, store_name, barcode,
       su AS store_units, du AS dc_units, tu AS transit_units, ttu AS total_units
FROM x WHERE d IS NOT NULL
  AND NOT (store_units IS NOT NULL AND store_units <> '' AND su IS NULL)
  AND NOT (dc_units IS NOT NULL AND dc_units <> '' AND du IS NULL)
  AND NOT (transit_units IS NOT NULL AND transit_units <> '' AND tu IS NULL)
  AND NOT (total_units IS NOT NULL AND total_units <> '' AND ttu IS NULL)
