-- Every raw stock line, parsed.
SELECT country, file_name, CAST(try_strptime(stock_date, '%d-%m-%Y') AS DATE) AS stock_date,
       chain, sub_chain, store_name, barcode,
       TRY_CAST(replace(store_units, ',', '') AS DECIMAL(20,4)) AS store_units,
       TRY_CAST(replace(dc_units, ',', '') AS DECIMAL(20,4)) AS dc_units,
       TRY_CAST(replace(transit_units, ',', '') AS DECIMAL(20,4)) AS transit_units,
       TRY_CAST(replace(total_units, ',', '') AS DECIMAL(20,4)) AS total_units
FROM stock_extract
