-- Ten terms with most subjects per cohort, ties by term.
WITH pooled AS (
  SELECT *,
    CASE WHEN lower(treatment_assignment) = 'placebo' THEN '0' ELSE CAST(group_number AS VARCHAR) END AS cohort,
    CASE WHEN lower(treatment_assignment) = 'placebo' THEN 'Placebo' ELSE group_label END AS cohort_label
  FROM ae_records
), counts AS (
  SELECT cohort, pt,
    count(DISTINCT subject_id) + max(CASE WHEN subject_id IS NULL THEN 1 ELSE 0 END) AS n_subjects,
    count(*) AS n_events
  FROM pooled WHERE pt IS NOT NULL GROUP BY cohort, pt
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cohort ORDER BY n_subjects DESC, pt) AS rank FROM counts
)
SELECT cohort, CAST(rank AS INTEGER) AS rank, pt, CAST(n_subjects AS BIGINT) AS n_subjects, CAST(n_events AS BIGINT) AS n_events
FROM ranked WHERE rank <= 10
