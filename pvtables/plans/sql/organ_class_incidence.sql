WITH common AS (
    SELECT pt FROM ae_records WHERE pt IS NOT NULL
    GROUP BY pt HAVING count(DISTINCT coalesce(subject_id, '<none>')) > 1
), rows AS (
    SELECT CASE WHEN lower(treatment_assignment) = 'placebo' THEN '0' ELSE group_number::VARCHAR END AS cohort, coalesce(subject_id, '<none>') AS subject, pt FROM ae_records
), totals AS (
    SELECT cohort, count(DISTINCT subject) AS denominator FROM rows GROUP BY cohort
), events AS (
    SELECT DISTINCT t.organ_class, r.pt, r.cohort, r.subject
    FROM rows r LEFT JOIN term_classes t ON lower(regexp_replace(t.pt, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(r.pt, '^\s+|\s+$', '', 'g')) WHERE r.pt IS NOT NULL
), found AS (
    SELECT DISTINCT organ_class, NULL AS pt, cohort, subject FROM events
    UNION ALL SELECT organ_class, pt, cohort, subject FROM events WHERE pt IN (SELECT pt FROM common)
), lines AS (
    SELECT organ_class, pt, count(*) AS n FROM found GROUP BY ALL
), ranked AS (
    SELECT l.*, row_number() OVER (
        ORDER BY (SELECT max(m.n) FROM lines m WHERE m.pt IS NULL AND m.organ_class IS NOT DISTINCT FROM l.organ_class) DESC,
            organ_class NULLS LAST, pt IS NOT NULL, n DESC, pt) AS row_order
    FROM lines l
), cells AS (
    SELECT l.organ_class, l.pt, t.cohort, t.denominator, l.row_order, count(f.subject) AS n
    FROM ranked l CROSS JOIN totals t
    LEFT JOIN found f ON f.cohort = t.cohort AND f.organ_class IS NOT DISTINCT FROM l.organ_class AND f.pt IS NOT DISTINCT FROM l.pt
    GROUP BY ALL
), whole AS (
    SELECT organ_class, pt, cohort, n, denominator, row_order FROM cells
    UNION ALL SELECT organ_class, pt, 'All', sum(n), sum(denominator), row_order FROM cells GROUP BY ALL
)
SELECT organ_class, pt, cohort, n::BIGINT AS n, denominator::BIGINT AS denominator,
    round_even(n / denominator * 100, 1) AS pct, row_order
FROM whole
