WITH events AS (SELECT DISTINCT * FROM ae_records WHERE pt IS NOT NULL)
SELECT e.record_id, e.subject_id, CASE WHEN lower(e.treatment_assignment) = 'placebo' THEN '0' ELSE e.group_number::VARCHAR END AS cohort, e.pt,
    coalesce((SELECT list_sort(list(DISTINCT organ_class)) FROM term_classes t WHERE lower(regexp_replace(t.pt, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(e.pt, '^\s+|\s+$', '', 'g'))), []) AS organ_classes,
    e.start_date,
    e.start_date - s.first_dose_on + CASE WHEN e.start_date >= s.first_dose_on THEN 1 ELSE 0 END AS study_day,
    e.start_date >= s.first_dose_on AS treatment_emergent,
    CASE WHEN e.end_date >= e.start_date THEN e.end_date - e.start_date + 1 END AS duration_days,
    row_number() OVER (PARTITION BY e.subject_id, e.pt ORDER BY e.start_date NULLS LAST, e.record_id) = 1 AS first_of_term
FROM events e LEFT JOIN subjects s USING (randomisation_id)
