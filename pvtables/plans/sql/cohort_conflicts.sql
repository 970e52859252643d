-- Cohort code and label pairs that make the cohort columns ambiguous.
WITH pooled AS (
  SELECT *,
    CASE WHEN lower(treatment_assignment) = 'placebo' THEN '0' ELSE CAST(group_number AS VARCHAR) END AS cohort,
    CASE WHEN lower(treatment_assignment) = 'placebo' THEN 'Placebo' ELSE group_label END AS cohort_label
  FROM ae_records
), pairs AS (
  SELECT DISTINCT cohort, cohort_label FROM pooled
), judged AS (
  SELECT cohort, cohort_label,
    CASE WHEN cohort IS NULL OR cohort_label IS NULL THEN 'null_code_or_label'
         WHEN count(*) OVER (PARTITION BY cohort) > 1 THEN 'code_with_many_labels'
         WHEN count(*) OVER (PARTITION BY cohort_label) > 1 THEN 'label_with_many_codes'
         WHEN lower(cohort_label) IN ('all', 'item') THEN 'reserved_label' END AS problem
  FROM pairs
)
SELECT * FROM judged WHERE problem IS NOT NULL
