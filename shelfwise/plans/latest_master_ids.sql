-- Per master catalogue: the last store, address and entity numbers.
SELECT catalogue, max(store_id) AS last_store_id, max(address_id) AS last_address_id,
       max(address_entity_id) AS last_entity_id,
       max(address_id) FILTER (WHERE address_entity_id =
           (SELECT max(address_entity_id) FROM store_master s2 WHERE s2.catalogue = s.catalogue))
         AS address_id_at_last_entity
FROM store_master s GROUP BY catalogue
