-- One row per subject and cohort with the six safety flags and the row count.
WITH pooled AS (
  SELECT *,
    CASE WHEN lower(treatment_assignment) = 'placebo' THEN '0' ELSE CAST(group_number AS VARCHAR) END AS cohort,
    CASE WHEN lower(treatment_assignment) = 'placebo' THEN 'Placebo' ELSE group_label END AS cohort_label
  FROM ae_records
)
SELECT subject_id, cohort, cohort_label,
  bool_and(pt IS NOT NULL) AS any_ae,
  bool_or(coalesce(causality_coded = 'Related', false)) AS any_ar,
  bool_or(coalesce(aesi = 'Yes', false)) AS any_aesi,
  bool_or(coalesce(sae = 'Yes', false)) AS any_sae,
  bool_or(coalesce(outcome = 'Fatal', false)) AS any_death,
  bool_or(coalesce(discontinuation = 'yes', false)) AS any_discontinuation,
  CAST(count(*) AS BIGINT) AS n_rows
FROM pooled GROUP BY subject_id, cohort, cohort_label
