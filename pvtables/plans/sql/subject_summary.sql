-- Per subject and cohort: events, distinct terms, first and last onset, flags.
WITH pooled AS (
  SELECT *,
    CASE WHEN lower(treatment_assignment) = 'placebo' THEN '0' ELSE CAST(group_number AS VARCHAR) END AS cohort,
    CASE WHEN lower(treatment_assignment) = 'placebo' THEN 'Placebo' ELSE group_label END AS cohort_label
  FROM ae_records
)
SELECT subject_id, cohort, CAST(count(pt) AS BIGINT) AS n_events, CAST(count(DISTINCT pt) AS BIGINT) AS n_terms,
  min(start_date) FILTER (WHERE pt IS NOT NULL) AS first_onset,
  max(start_date) FILTER (WHERE pt IS NOT NULL) AS last_onset,
  bool_or(coalesce(sae = 'Yes', false)) AS any_sae,
  bool_or(coalesce(causality_coded = 'Related', false)) AS any_related
FROM pooled GROUP BY subject_id, cohort
