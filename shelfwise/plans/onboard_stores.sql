-- Every vendor catalogue row with its status and final store ID.
WITH {audit},
ranked AS (
  SELECT chain_id, store_code, row_number() OVER (ORDER BY chain_id, store_code) AS rk
  FROM (SELECT DISTINCT chain_id, store_code FROM audit WHERE status = 'unregistered' AND store_code IS NOT NULL)),
seed AS (SELECT coalesce(max(store_id), 0) AS seed FROM store_master WHERE catalogue = 'CAT')
SELECT c.sheet_row, c.country, c.store_name, c.store_code,
       CASE WHEN a.sheet_row IS NULL THEN 'mapped' WHEN a.status <> 'unregistered' THEN a.status
            WHEN r.rk IS NOT NULL THEN 'registered' ELSE 'rejected' END AS status,
       CASE WHEN a.sheet_row IS NULL THEN CAST(c.store_id_raw AS BIGINT) WHEN a.status <> 'unregistered' THEN a.store_id
            ELSE s.seed + r.rk END AS store_id
FROM store_catalogue c LEFT JOIN audit a ON a.sheet_row = c.sheet_row
LEFT JOIN ranked r ON r.chain_id = a.chain_id AND r.store_code = a.store_code AND a.status = 'unregistered', seed s
