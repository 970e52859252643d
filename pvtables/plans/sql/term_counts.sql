-- Distinct subjects (null as one) and event rows per exact term and cohort.
WITH pooled AS (
  SELECT *,
    CASE WHEN lower(treatment_assignment) = 'placebo' THEN '0' ELSE CAST(group_number AS VARCHAR) END AS cohort,
    CASE WHEN lower(treatment_assignment) = 'placebo' THEN 'Placebo' ELSE group_label END AS cohort_label
  FROM ae_records
)
SELECT pt, cohort, cohort_label,
  CAST(count(DISTINCT subject_id) + max(CASE WHEN subject_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_subjects,
  CAST(count(*) AS BIGINT) AS n_events
FROM pooled WHERE pt IS NOT NULL GROUP BY pt, cohort, cohort_label
