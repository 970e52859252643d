-- Subjects with both event rows and a roster row in one cohort.
WITH pooled AS (
  SELECT *,
    CASE WHEN lower(treatment_assignment) = 'placebo' THEN '0' ELSE CAST(group_number AS VARCHAR) END AS cohort,
    CASE WHEN lower(treatment_assignment) = 'placebo' THEN 'Placebo' ELSE group_label END AS cohort_label
  FROM ae_records
)
SELECT subject_id, cohort, CAST(count(pt) AS BIGINT) AS n_events, CAST(count(*) - count(pt) AS BIGINT) AS n_roster
FROM pooled GROUP BY subject_id, cohort HAVING count(pt) > 0 AND count(*) > count(pt)
