-- Subject overview computed separately for each study.
WITH pooled AS (
  SELECT *,
    CASE WHEN lower(treatment_assignment) = 'placebo' THEN '0' ELSE CAST(group_number AS VARCHAR) END AS cohort,
    CASE WHEN lower(treatment_assignment) = 'placebo' THEN 'Placebo' ELSE group_label END AS cohort_label
  FROM ae_records
), flags AS (
  SELECT study_code, subject_id, cohort, cohort_label,
    bool_and(pt IS NOT NULL) AS any_ae,
    bool_or(coalesce(causality_coded = 'Related', false)) AS any_ar,
    bool_or(coalesce(aesi = 'Yes', false)) AS any_aesi,
    bool_or(coalesce(sae = 'Yes', false)) AS any_sae,
    bool_or(coalesce(outcome = 'Fatal', false)) AS any_death,
    bool_or(coalesce(discontinuation = 'yes', false)) AS any_disc
  FROM pooled GROUP BY study_code, subject_id, cohort, cohort_label
), per_cohort AS (
  SELECT study_code, cohort, cohort_label, count(*) AS subjects,
    count(*) FILTER (WHERE any_ae) AS any_ae, count(*) FILTER (WHERE any_ar) AS any_ar,
    count(*) FILTER (WHERE any_aesi) AS any_aesi, count(*) FILTER (WHERE any_sae) AS any_sae,
    count(*) FILTER (WHERE any_death) AS any_death, count(*) FILTER (WHERE any_disc) AS any_disc
  FROM flags GROUP BY study_code, cohort, cohort_label
), cells AS (
  SELECT study_code, 'Any AE' AS item, cohort, cohort_label, any_ae AS n, subjects AS denominator FROM per_cohort
  UNION ALL SELECT study_code, 'Any AR', cohort, cohort_label, any_ar, subjects FROM per_cohort
  UNION ALL SELECT study_code, 'Any AESI', cohort, cohort_label, any_aesi, subjects FROM per_cohort
  UNION ALL SELECT study_code, 'Any SAE', cohort, cohort_label, any_sae, subjects FROM per_cohort
  UNION ALL SELECT study_code, 'Any AE leading to death', cohort, cohort_label, any_death, subjects FROM per_cohort
  UNION ALL SELECT study_code, 'Any AE leading to discontinuation', cohort, cohort_label, any_disc, subjects FROM per_cohort
  UNION ALL SELECT study_code, 'Number of subjects', cohort, cohort_label, subjects, subjects FROM per_cohort
), margin AS (
  SELECT study_code, item, 'All' AS cohort, 'All' AS cohort_label, sum(n) AS n, sum(denominator) AS denominator
  FROM cells GROUP BY study_code, item
), ranked AS (
  SELECT study_code, item, row_number() OVER (PARTITION BY study_code ORDER BY n DESC, item) AS row_order FROM margin
), all_rows AS (
  SELECT * FROM cells UNION ALL SELECT * FROM margin
), shares AS (
  SELECT *, CAST(n AS DOUBLE) / denominator * 100 AS p FROM all_rows
)
SELECT s.study_code, s.item, s.cohort, s.cohort_label, CAST(s.n AS BIGINT) AS n, CAST(s.denominator AS BIGINT) AS denominator,
  CASE WHEN s.denominator = 0 THEN NULL
       WHEN s.p - floor(s.p * 10) / 10 < ceil(s.p * 10) / 10 - s.p
         OR (s.p - floor(s.p * 10) / 10 = ceil(s.p * 10) / 10 - s.p AND floor(s.p * 10) % 2 = 0)
       THEN floor(s.p * 10) / 10 ELSE ceil(s.p * 10) / 10 END AS pct,
  CAST(r.row_order AS INTEGER) AS row_order
FROM shares s JOIN ranked r USING (study_code, item)
