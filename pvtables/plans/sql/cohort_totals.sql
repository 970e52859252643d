-- Subjects (null id as one) and event rows per cohort, All summing cohorts.
WITH pooled AS (
  SELECT *,
    CASE WHEN lower(treatment_assignment) = 'placebo' THEN '0' ELSE CAST(group_number AS VARCHAR) END AS cohort,
    CASE WHEN lower(treatment_assignment) = 'placebo' THEN 'Placebo' ELSE group_label END AS cohort_label
  FROM ae_records
), per_cohort AS (
  SELECT cohort, cohort_label,
    count(DISTINCT subject_id) + max(CASE WHEN subject_id IS NULL THEN 1 ELSE 0 END) AS subjects,
    count(pt) AS events
  FROM pooled GROUP BY cohort, cohort_label
)
SELECT cohort, cohort_label, CAST(subjects AS BIGINT) AS subjects, CAST(events AS BIGINT) AS events FROM per_cohort
UNION ALL
SELECT 'All', 'All', CAST(sum(subjects) AS BIGINT), CAST(sum(events) AS BIGINT) FROM per_cohort
