-- The audit's resolved stores with their master IDs.
WITH {audit}
SELECT sheet_row, country, store_name, store_code, store_id FROM audit WHERE status = 'resolved'
