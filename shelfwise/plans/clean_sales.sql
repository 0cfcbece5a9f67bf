-- Every raw sales line, parsed.
SELECT country, file_name,
       CAST(try_strptime(string_split(week_label, ' ')[3], '%d-%m-%Y') AS DATE) AS week_start,
       CAST(try_strptime(string_split(week_label, ' ')[-1], '%d-%m-%Y') AS DATE) AS week_end,
       chain, sub_chain, store_name, barcode,
       TRY_CAST(replace(units, ',', '') AS DECIMAL(20,4)) AS units,
       TRY_CAST(replace(amount, ',', '') AS DECIMAL(20,4)) AS amount
FROM sellout_extract
