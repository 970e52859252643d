-- Subjects per term and cohort at their worst severity, All summing cohorts.
WITH pooled AS (
  SELECT *,
    CASE WHEN lower(treatment_assignment) = 'placebo' THEN '0' ELSE CAST(group_number AS VARCHAR) END AS cohort,
    CASE WHEN lower(treatment_assignment) = 'placebo' THEN 'Placebo' ELSE group_label END AS cohort_label
  FROM ae_records
), graded AS (
  SELECT pt, cohort, subject_id,
    max(CASE severity_label WHEN 'Mild' THEN 1 WHEN 'Moderate' THEN 2 WHEN 'Severe' THEN 3 END) AS grade
  FROM pooled WHERE pt IS NOT NULL AND severity_label IN ('Mild', 'Moderate', 'Severe')
  GROUP BY pt, cohort, subject_id
), per_cohort AS (
  SELECT pt, cohort, grade, count(*) AS n FROM graded GROUP BY ALL
), all_rows AS (
  SELECT * FROM per_cohort UNION ALL SELECT pt, 'All', grade, sum(n) FROM per_cohort GROUP BY pt, grade
)
SELECT pt, cohort, CASE grade WHEN 1 THEN 'Mild' WHEN 2 THEN 'Moderate' ELSE 'Severe' END AS severity,
  CAST(n AS BIGINT) AS n_subjects FROM all_rows
