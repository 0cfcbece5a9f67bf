-- Totals of the reporting table per version, year, week and channel.
SELECT version, iso_year, iso_week, channel,
       CAST(coalesce(sum(sellout_units), 0) AS DECIMAL(20,4)) AS sellout_units,
       CAST(coalesce(sum(sellout_amount), 0) AS DECIMAL(20,4)) AS sellout_amount,
       CAST(coalesce(sum(inventory_units), 0) AS DECIMAL(20,4)) AS inventory_units,
       CAST(coalesce(sum(inventory_amount), 0) AS DECIMAL(20,4)) AS inventory_amount,
       count(*) AS row_count, count(DISTINCT barcode) AS barcodes
FROM viewer_weekly GROUP BY ALL
