-- Subjects whose rows fall into two or more cohorts after pooling.
WITH pooled AS (
  SELECT *,
    CASE WHEN lower(treatment_assignment) = 'placebo' THEN '0' ELSE CAST(group_number AS VARCHAR) END AS cohort,
    CASE WHEN lower(treatment_assignment) = 'placebo' THEN 'Placebo' ELSE group_label END AS cohort_label
  FROM ae_records
)
SELECT subject_id, list_sort(list(DISTINCT cohort)) AS cohorts, CAST(count(*) AS BIGINT) AS n_rows
FROM pooled WHERE subject_id IS NOT NULL GROUP BY subject_id HAVING count(DISTINCT cohort) >= 2
