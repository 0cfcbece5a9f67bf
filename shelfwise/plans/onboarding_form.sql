-- The registration form of every unregistered store.
WITH {audit}
SELECT a.country, NULL::VARCHAR AS SucUn, c.sub_chain_name || ' (' || a.store_code || ')' AS SucNombre,
       NULL::VARCHAR AS SucDescripcion, NULL::DATE AS SucFechaApertura, NULL::DECIMAL(20,4) AS SucMetros,
       NULL::VARCHAR AS SucTelPrincipal, NULL::VARCHAR AS SucTelAlterno, NULL::VARCHAR AS SucFax,
       NULL::VARCHAR AS SucMail, NULL::VARCHAR AS SucRFC, NULL::VARCHAR AS SucURL, NULL::DATE AS SucFechaIng,
       a.store_code AS SucCodCliente, 3 AS ClaTndID, a.chain_id AS CadID, NULL::INTEGER AS StaGenId,
       NULL::INTEGER AS CidID, a.store_name AS DirCalle, NULL::VARCHAR AS DirNumExterior,
       NULL::VARCHAR AS DirNumInterior, 'X' AS DirColonia, 'X' AS DirEntreCalles, '00000' AS CodPstID
FROM audit a JOIN chain_catalogue c ON c.country = a.country AND c.sub_chain = a.sub_chain
WHERE a.status = 'unregistered'
