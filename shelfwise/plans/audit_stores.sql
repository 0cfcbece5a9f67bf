-- Each unmapped catalogue row with its chain and its audit status.
WITH u AS (
  SELECT * FROM store_catalogue
  WHERE NOT coalesce(regexp_full_match(store_id_raw, '[0-9]+') AND TRY_CAST(store_id_raw AS BIGINT) > 0, false)),
m AS (
  SELECT store_code, chain_id, max(store_id) AS master_id FROM store_master
  WHERE catalogue = 'CAT' AND store_id IS NOT NULL GROUP BY ALL),
a AS (
  SELECT u.sheet_row, u.country, u.store_name, u.store_code, u.sub_chain, c.client_group, c.chain_id,
         c.sub_chain_name, c.country AS c_country, m.master_id
  FROM u LEFT JOIN chain_catalogue c ON c.country = u.country AND c.sub_chain = u.sub_chain
  LEFT JOIN m ON m.store_code = u.store_code AND m.chain_id = c.chain_id)
SELECT sheet_row, country, store_name, store_code, sub_chain, client_group, chain_id,
       CASE WHEN c_country IS NULL OR client_group IS NULL THEN 'unknown_chain'
            WHEN master_id IS NOT NULL THEN 'resolved' ELSE 'unregistered' END AS status,
       CASE WHEN c_country IS NOT NULL AND client_group IS NOT NULL THEN master_id END AS store_id
FROM a
