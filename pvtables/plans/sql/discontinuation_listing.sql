-- Events that led to discontinuation numbered in listing order (cohort as text if any row is pooled, else as a number).
WITH pooled AS (
  SELECT *,
    coalesce(lower(treatment_assignment) = 'placebo', false) AS is_placebo,
    CASE WHEN lower(treatment_assignment) = 'placebo' THEN '0' ELSE CAST(group_number AS VARCHAR) END AS cohort,
    CASE WHEN lower(treatment_assignment) = 'placebo' THEN 'Placebo' ELSE group_label END AS cohort_label
  FROM ae_records
), mode AS (
  SELECT bool_or(is_placebo) AS by_text FROM pooled
)
SELECT CAST(row_number() OVER (ORDER BY
         CASE WHEN m.by_text THEN p.cohort END NULLS LAST,
         CASE WHEN NOT m.by_text THEN TRY_CAST(p.cohort AS BIGINT) END NULLS LAST,
         p.cohort NULLS LAST,
         p.randomisation_id NULLS LAST, p.start_date NULLS LAST, p.record_id NULLS LAST) AS BIGINT) AS row_order,
  p.record_id, p.cohort_label AS "group", p.subject_id, p.randomisation_id, p.pt, p.start_date,
  p.end_date, p.outcome, p.severity_label, p.causality_coded
FROM pooled p CROSS JOIN mode m
WHERE p.pt IS NOT NULL AND p.discontinuation = 'yes'
