-- Records with investigator text but no coded term.
SELECT DISTINCT record_id, subject_id, group_number, verbatim_term FROM ae_records
WHERE pt IS NULL AND verbatim_term IS NOT NULL AND trim(verbatim_term, E' \t\n\r\x0B\f') <> ''
