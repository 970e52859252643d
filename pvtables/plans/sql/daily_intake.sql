-- Rows, events and distinct subjects (null as one) per UTC day of arrival and cohort.
WITH pooled AS (
  SELECT *,
    CASE WHEN lower(treatment_assignment) = 'placebo' THEN '0' ELSE CAST(group_number AS VARCHAR) END AS cohort,
    CASE WHEN lower(treatment_assignment) = 'placebo' THEN 'Placebo' ELSE group_label END AS cohort_label
  FROM ae_records
)
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, cohort, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(pt) AS BIGINT) AS n_events,
  CAST(count(DISTINCT subject_id) + max(CASE WHEN subject_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_subjects
FROM pooled GROUP BY ALL
