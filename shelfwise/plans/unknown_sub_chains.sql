-- Sub-chains of unmapped catalogue rows that have no client group.
SELECT country, sub_chain, count(*) AS stores FROM store_catalogue u
WHERE NOT coalesce(regexp_full_match(store_id_raw, '[0-9]+') AND TRY_CAST(store_id_raw AS BIGINT) > 0, false)
  AND NOT EXISTS (SELECT 1 FROM chain_catalogue c WHERE c.country = u.country
                  AND c.sub_chain = u.sub_chain AND c.client_group IS NOT NULL)
GROUP BY ALL
