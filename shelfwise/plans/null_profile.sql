-- Null counts of every parsed sales column per country.
WITH c AS (
  SELECT country, file_name,
         CAST(try_strptime(string_split(week_label, ' ')[3], '%d-%m-%Y') AS DATE) AS week_start,
         CAST(try_strptime(string_split(week_label, ' ')[-1], '%d-%m-%Y') AS DATE) AS week_end,
         chain, sub_chain, store_name, barcode,
         TRY_CAST(replace(units, ',', '') AS DECIMAL(20,4)) AS units,
         TRY_CAST(replace(amount, ',', '') AS DECIMAL(20,4)) AS amount
  FROM sellout_extract)
SELECT country, column_name, nulls, row_count FROM (
  SELECT country, count(*) AS row_count,
         count(*) FILTER (WHERE file_name IS NULL) AS file_name,
         count(*) FILTER (WHERE week_start IS NULL) AS week_start,
         count(*) FILTER (WHERE week_end IS NULL) AS week_end,
         count(*) FILTER (WHERE chain IS NULL) AS chain,
         count(*) FILTER (WHERE sub_chain IS NULL) AS sub_chain,
         count(*) FILTER (WHERE store_name IS NULL) AS store_name,
         count(*) FILTER (WHERE barcode IS NULL) AS barcode,
         count(*) FILTER (WHERE units IS NULL) AS units,
         count(*) FILTER (WHERE amount IS NULL) AS amount
  FROM c GROUP BY country)
UNPIVOT (nulls FOR column_name IN (file_name, week_start, week_end, chain, sub_chain,
                                   store_name, barcode, units, amount))
