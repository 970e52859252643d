-- Events and distinct subjects (null as one) per cohort and month of onset.
WITH pooled AS (
  SELECT *,
    CASE WHEN lower(treatment_assignment) = 'placebo' THEN '0' ELSE CAST(group_number AS VARCHAR) END AS cohort,
    CASE WHEN lower(treatment_assignment) = 'placebo' THEN 'Placebo' ELSE group_label END AS cohort_label
  FROM ae_records
)
SELECT cohort, CAST(date_trunc('month', start_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS n_events,
  CAST(count(DISTINCT subject_id) + max(CASE WHEN subject_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_subjects
FROM pooled WHERE pt IS NOT NULL GROUP BY ALL
