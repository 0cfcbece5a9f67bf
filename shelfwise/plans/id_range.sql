-- Per country: catalogue rows, integer store-ID range, non-integer IDs and product-ID range.
WITH c AS (
  SELECT country, count(*) AS catalogue_rows,
         min(CASE WHEN ok THEN id END) AS min_store_id, max(CASE WHEN ok THEN id END) AS max_store_id,
         count(*) FILTER (WHERE NOT ok) AS not_integer
  FROM (SELECT country, TRY_CAST(store_id_raw AS BIGINT) AS id,
               coalesce(regexp_full_match(store_id_raw, '[0-9]+') AND TRY_CAST(store_id_raw AS BIGINT) > 0, false) AS ok
        FROM store_catalogue) GROUP BY country),
p AS (SELECT country, min(product_id) AS min_product_id, max(product_id) AS max_product_id
      FROM product_master GROUP BY country)
SELECT coalesce(c.country, p.country) AS country, coalesce(catalogue_rows, 0) AS catalogue_rows,
       min_store_id, max_store_id, coalesce(not_integer, 0) AS not_integer, min_product_id, max_product_id
FROM c FULL OUTER JOIN p ON c.country = p.country
