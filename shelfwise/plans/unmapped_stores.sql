-- Store names of current lines that the catalogue cannot map to a store ID.
WITH {current_lines},
n AS (SELECT country, store_name, count(*) AS lines FROM
        (SELECT country, store_name FROM cur_sales UNION ALL SELECT country, store_name FROM cur_stock)
      GROUP BY ALL)
SELECT country, store_name,
       EXISTS (SELECT 1 FROM store_catalogue c WHERE c.country = n.country AND c.store_name = n.store_name) AS in_catalogue,
       lines
FROM n WHERE NOT EXISTS (
  SELECT 1 FROM store_catalogue c WHERE c.country = n.country AND c.store_name = n.store_name
    AND regexp_full_match(c.store_id_raw, '[0-9]+') AND TRY_CAST(c.store_id_raw AS BIGINT) > 0)
