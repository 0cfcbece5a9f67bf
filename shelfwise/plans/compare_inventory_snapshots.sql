-- Each revised line paired with every published line of the same key.
SELECT n.iso_year, n.iso_week, n.channel, n.client_group, n.barcode,
       o.inventory_units AS old_units, n.inventory_units AS new_units,
       CAST(o.inventory_units - n.inventory_units AS DECIMAL(20,4)) AS difference,
       CAST(coalesce(CASE WHEN n.inventory_units <> 0 THEN n.inventory_units END,
                     o.inventory_units, 0) AS DECIMAL(20,4)) AS final_units
FROM (SELECT * FROM viewer_weekly WHERE version = 'revised' AND iso_year IS NOT NULL
        AND iso_week IS NOT NULL AND channel IS NOT NULL AND client_group IS NOT NULL
        AND barcode IS NOT NULL) n
LEFT JOIN (SELECT * FROM viewer_weekly WHERE version = 'published') o
  ON o.iso_year = n.iso_year AND o.iso_week = n.iso_week AND o.channel = n.channel
 AND o.client_group = n.client_group AND o.barcode = n.barcode
