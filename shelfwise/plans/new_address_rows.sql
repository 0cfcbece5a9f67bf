-- Address rows with new address and entity IDs for each registration catalogue.
WITH {audit},
form AS (
  SELECT a.country, c.sub_chain_name || ' (' || a.store_code || ')' AS SucNombre,
         a.store_code AS SucCodCliente, a.chain_id AS CadID, a.store_name AS DirCalle
  FROM audit a JOIN chain_catalogue c ON c.country = a.country AND c.sub_chain = a.sub_chain
  WHERE a.status = 'unregistered'),
ranked AS (SELECT *, row_number() OVER (ORDER BY CadID, SucCodCliente, DirCalle, country, SucNombre) AS rk FROM form),
cats AS (SELECT * FROM (VALUES ('CIG'), ('CAT'), ('MAS')) t(catalogue)),
seeds AS (SELECT k.catalogue, coalesce(max(m.address_id), 0) AS a_seed,
                 coalesce(max(m.address_entity_id), 0) AS e_seed FROM cats k
          LEFT JOIN store_master m ON m.catalogue = k.catalogue GROUP BY k.catalogue)
SELECT s.catalogue, s.a_seed + r.rk AS DirID, r.DirCalle, '' AS DirNumExterior, '' AS DirNumInterior,
       CASE WHEN s.catalogue <> 'CIG' THEN 'X' END AS DirColonia,
       CASE WHEN s.catalogue <> 'CIG' THEN 'X' END AS DirEntreCalles, '00000' AS CodPstID,
       NULL::INTEGER AS AsenID, 216 AS CidID, 3 AS TipoEntID, 1 AS TipoDirID,
       s.e_seed + r.rk AS DirEntidadID, 1 AS StaGenID
FROM ranked r, seeds s
