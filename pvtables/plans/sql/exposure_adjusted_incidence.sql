WITH common AS (
    SELECT pt FROM ae_records WHERE pt IS NOT NULL
    GROUP BY pt HAVING count(DISTINCT coalesce(subject_id, '<none>')) > 1
), exposed AS (
    SELECT randomisation_id, CASE WHEN lower(treatment_assignment) = 'placebo' THEN '0' ELSE group_number::VARCHAR END AS cohort, last_dose_on - first_dose_on + 1 AS days
    FROM subjects WHERE last_dose_on >= first_dose_on
), years AS (
    SELECT cohort, sum(days) AS days FROM exposed GROUP BY cohort
), cells AS (
    SELECT c.pt, y.cohort, y.days,
        (SELECT count(DISTINCT e.randomisation_id) FROM ae_records r JOIN exposed e USING (randomisation_id)
         WHERE r.pt = c.pt AND e.cohort = y.cohort) AS n
    FROM common c CROSS JOIN years y
), rows AS (
    SELECT * FROM cells UNION ALL SELECT pt, 'All', sum(days), sum(n) FROM cells GROUP BY pt
)
SELECT pt, cohort, n::BIGINT AS n_subjects, (days / 365.25)::DOUBLE AS subject_years, (100 * n / (days / 365.25))::DOUBLE AS rate
FROM rows
