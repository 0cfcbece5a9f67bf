-- Store rows with new IDs for each registration catalogue.
WITH {audit},
form AS (
  SELECT a.country, c.sub_chain_name || ' (' || a.store_code || ')' AS SucNombre,
         a.store_code AS SucCodCliente, a.chain_id AS CadID, a.store_name AS DirCalle
  FROM audit a JOIN chain_catalogue c ON c.country = a.country AND c.sub_chain = a.sub_chain
  WHERE a.status = 'unregistered'),
ranked AS (SELECT *, row_number() OVER (ORDER BY CadID, SucCodCliente, DirCalle, country, SucNombre) AS rk FROM form),
cats AS (SELECT * FROM (VALUES ('CIG'), ('CAT'), ('MAS')) t(catalogue)),
seeds AS (SELECT k.catalogue, coalesce(max(m.store_id), 0) AS seed FROM cats k
          LEFT JOIN store_master m ON m.catalogue = k.catalogue GROUP BY k.catalogue)
SELECT s.catalogue, s.seed + r.rk AS SucID, '' AS SucUn, r.SucNombre, '' AS SucDescripcion,
       NULL::DATE AS SucFechaApertura, NULL::DECIMAL(20,4) AS SucMetros, '' AS SucTelPrincipal,
       '' AS SucTelAlterno, '' AS SucFax,
       CASE WHEN s.catalogue = 'CIG' THEN '' END AS SucMail, '' AS SucRFC,
       CASE WHEN s.catalogue = 'CIG' THEN '' END AS SucURL, NULL::DATE AS SucFechaIng,
       r.SucCodCliente, CASE WHEN s.catalogue <> 'CIG' THEN '' END AS SucNitAtlas,
       CASE WHEN s.catalogue <> 'CIG' THEN 0 END AS SucEsCedis, 3 AS ClaTndID, r.CadID,
       NULL::INTEGER AS TipoAndID, 1 AS StaGenID, CASE WHEN s.catalogue = 'MAS' THEN 1 END AS SucPromotor
FROM ranked r, seeds s
