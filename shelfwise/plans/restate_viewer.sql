-- Revised reporting rows merged into the published ones per year, week,
-- channel, client group and barcode (without leading zeros).
WITH v AS (
  SELECT version, iso_year, iso_week, channel, client_group,
         coalesce(nullif(ltrim(barcode, '0'), ''), CASE WHEN barcode <> '' THEN '0' ELSE '' END) AS barcode,
         brand, product_group, product_id, product_name,
         sellout_units, sellout_amount, inventory_units, inventory_amount
  FROM viewer_weekly
  WHERE iso_year IS NOT NULL AND iso_week IS NOT NULL AND channel IS NOT NULL
    AND client_group IS NOT NULL AND barcode IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY version, iso_year, iso_week, channel, client_group, barcode
     ORDER BY brand DESC NULLS LAST, product_group DESC NULLS LAST, product_id DESC NULLS LAST,
              product_name DESC NULLS LAST) AS rn
  FROM v),
side AS (
  SELECT version, iso_year, iso_week, channel, client_group, barcode,
         max(CASE WHEN rn = 1 THEN brand END) AS brand,
         max(CASE WHEN rn = 1 THEN product_group END) AS product_group,
         max(CASE WHEN rn = 1 THEN product_id END) AS product_id,
         max(CASE WHEN rn = 1 THEN product_name END) AS product_name,
         coalesce(sum(sellout_units), 0) AS sellout_units,
         coalesce(sum(sellout_amount), 0) AS sellout_amount,
         coalesce(sum(inventory_units), 0) AS inventory_units,
         coalesce(sum(inventory_amount), 0) AS inventory_amount
  FROM ranked GROUP BY ALL),
o AS (SELECT * FROM side WHERE version = 'published'),
n AS (SELECT * FROM side WHERE version = 'revised')
SELECT coalesce(n.iso_year, o.iso_year) AS iso_year, coalesce(n.iso_week, o.iso_week) AS iso_week,
       coalesce(n.channel, o.channel) AS channel, coalesce(n.client_group, o.client_group) AS client_group,
       coalesce(n.barcode, o.barcode) AS barcode,
       CASE WHEN n.barcode IS NOT NULL THEN n.brand ELSE o.brand END AS brand,
       CASE WHEN n.barcode IS NOT NULL THEN n.product_group ELSE o.product_group END AS product_group,
       CASE WHEN n.barcode IS NOT NULL THEN n.product_id ELSE o.product_id END AS product_id,
       CASE WHEN n.barcode IS NOT NULL THEN n.product_name ELSE o.product_name END AS product_name,
       CAST(CASE WHEN n.barcode IS NOT NULL THEN n.sellout_units ELSE o.sellout_units END AS DECIMAL(20,4)) AS sellout_units,
       CAST(CASE WHEN n.barcode IS NOT NULL THEN n.sellout_amount ELSE o.sellout_amount END AS DECIMAL(20,4)) AS sellout_amount,
       CAST(CASE WHEN n.barcode IS NOT NULL AND n.inventory_units <> 0 THEN n.inventory_units
                 WHEN o.barcode IS NOT NULL THEN o.inventory_units ELSE 0 END AS DECIMAL(20,4)) AS inventory_units,
       CAST(CASE WHEN n.barcode IS NOT NULL AND n.inventory_amount <> 0 THEN n.inventory_amount
                 WHEN o.barcode IS NOT NULL THEN o.inventory_amount ELSE 0 END AS DECIMAL(20,4)) AS inventory_amount
FROM o FULL OUTER JOIN n
  ON o.iso_year = n.iso_year AND o.iso_week = n.iso_week AND o.channel = n.channel
 AND o.client_group = n.client_group AND o.barcode = n.barcode
