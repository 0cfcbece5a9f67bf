-- Every catalogue row with its own store ID or the audit's resolved one.
WITH {audit} ,
r AS (SELECT country, store_name, max(store_id) AS rid FROM audit WHERE status = 'resolved' GROUP BY ALL)
SELECT s.sheet_row, s.country, s.store_name, s.store_code, s.store_id_raw,
       coalesce(CASE WHEN regexp_full_match(s.store_id_raw, '[0-9]+') AND TRY_CAST(s.store_id_raw AS BIGINT) > 0
                     THEN TRY_CAST(s.store_id_raw AS BIGINT) END, r.rid) AS store_id,
       coalesce(NOT (regexp_full_match(s.store_id_raw, '[0-9]+') AND TRY_CAST(s.store_id_raw AS BIGINT) > 0), true)
         AND r.rid IS NOT NULL AS patched
FROM store_catalogue s LEFT JOIN r ON r.country = s.country AND r.store_name = s.store_name
