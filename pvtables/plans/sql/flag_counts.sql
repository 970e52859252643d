-- Subjects and flagged subjects per cohort, All summing cohorts.
WITH pooled AS (
  SELECT *,
    CASE WHEN lower(treatment_assignment) = 'placebo' THEN '0' ELSE CAST(group_number AS VARCHAR) END AS cohort,
    CASE WHEN lower(treatment_assignment) = 'placebo' THEN 'Placebo' ELSE group_label END AS cohort_label
  FROM ae_records
), flags AS (
  SELECT subject_id, cohort, cohort_label,
    bool_and(pt IS NOT NULL) AS any_ae,
    bool_or(coalesce(causality_coded = 'Related', false)) AS any_ar,
    bool_or(coalesce(aesi = 'Yes', false)) AS any_aesi,
    bool_or(coalesce(sae = 'Yes', false)) AS any_sae,
    bool_or(coalesce(outcome = 'Fatal', false)) AS any_death,
    bool_or(coalesce(discontinuation = 'yes', false)) AS any_discontinuation
  FROM pooled GROUP BY subject_id, cohort, cohort_label
), per_cohort AS (
  SELECT cohort, cohort_label, count(*) AS subjects,
    count(*) FILTER (WHERE any_ae) AS any_ae, count(*) FILTER (WHERE any_ar) AS any_ar,
    count(*) FILTER (WHERE any_aesi) AS any_aesi, count(*) FILTER (WHERE any_sae) AS any_sae,
    count(*) FILTER (WHERE any_death) AS any_death, count(*) FILTER (WHERE any_discontinuation) AS any_discontinuation
  FROM flags GROUP BY cohort, cohort_label
)
SELECT cohort, cohort_label, CAST(subjects AS BIGINT) subjects, CAST(any_ae AS BIGINT) any_ae, CAST(any_ar AS BIGINT) any_ar,
  CAST(any_aesi AS BIGINT) any_aesi, CAST(any_sae AS BIGINT) any_sae, CAST(any_death AS BIGINT) any_death,
  CAST(any_discontinuation AS BIGINT) any_discontinuation FROM per_cohort
UNION ALL
SELECT 'All', 'All', CAST(sum(subjects) AS BIGINT), CAST(sum(any_ae) AS BIGINT), CAST(sum(any_ar) AS BIGINT),
  CAST(sum(any_aesi) AS BIGINT), CAST(sum(any_sae) AS BIGINT), CAST(sum(any_death) AS BIGINT),
  CAST(sum(any_discontinuation) AS BIGINT) FROM per_cohort
