-- One row per record_id (copies are identical).
SELECT DISTINCT * FROM ae_records
