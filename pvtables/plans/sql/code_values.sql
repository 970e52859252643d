-- Frequency of each raw value of the coded columns and whether a report rule uses it.
WITH vals AS (
  SELECT 'treatment_assignment' AS column_name, treatment_assignment AS value FROM ae_records
  UNION ALL SELECT 'causality_coded', causality_coded FROM ae_records
  UNION ALL SELECT 'aesi', aesi FROM ae_records
  UNION ALL SELECT 'sae', sae FROM ae_records
  UNION ALL SELECT 'outcome', outcome FROM ae_records
  UNION ALL SELECT 'discontinuation', discontinuation FROM ae_records
  UNION ALL SELECT 'severity_label', severity_label FROM ae_records
)
SELECT column_name, value, CAST(count(*) AS BIGINT) AS n_rows,
  CASE column_name
    WHEN 'treatment_assignment' THEN coalesce(lower(value) = 'placebo', false)
    WHEN 'causality_coded' THEN coalesce(value = 'Related', false)
    WHEN 'aesi' THEN coalesce(value = 'Yes', false)
    WHEN 'sae' THEN coalesce(value = 'Yes', false)
    WHEN 'outcome' THEN coalesce(value = 'Fatal', false)
    WHEN 'discontinuation' THEN coalesce(value = 'yes', false)
  END AS recognised
FROM vals GROUP BY column_name, value
