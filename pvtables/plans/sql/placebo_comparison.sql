WITH common AS (
    SELECT pt FROM ae_records WHERE pt IS NOT NULL
    GROUP BY pt HAVING count(DISTINCT coalesce(subject_id, '<none>')) > 1
), rows AS (
    SELECT CASE WHEN lower(treatment_assignment) = 'placebo' THEN '0' ELSE group_number::VARCHAR END AS cohort, coalesce(subject_id, '<none>') AS subject, pt FROM ae_records
), totals AS (
    SELECT cohort, count(DISTINCT subject) AS denominator FROM rows GROUP BY cohort
), cells AS (
    SELECT c.pt, t.cohort, t.denominator,
        (SELECT count(DISTINCT subject) FROM rows r WHERE r.pt = c.pt AND r.cohort = t.cohort) AS n
    FROM common c CROSS JOIN totals t
), compared AS (
    SELECT a.pt, a.cohort, a.n, a.denominator, coalesce(b.n, 0) AS placebo_n, coalesce(b.denominator, 0) AS placebo_denominator,
        a.n / a.denominator AS p, b.n / b.denominator AS q
    FROM cells a LEFT JOIN cells b ON b.pt = a.pt AND b.cohort = '0' WHERE a.cohort <> '0'
)
SELECT pt, cohort, n, denominator, placebo_n, placebo_denominator, p - q AS risk_difference,
    p - q - 1.96 * sqrt(p * (1 - p) / denominator + q * (1 - q) / placebo_denominator) AS lower,
    p - q + 1.96 * sqrt(p * (1 - p) / denominator + q * (1 - q) / placebo_denominator) AS upper,
    CASE WHEN placebo_n > 0 THEN p / q END AS relative_risk
FROM compared
