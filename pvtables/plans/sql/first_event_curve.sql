WITH times AS (
SELECT s.randomisation_id, CASE WHEN lower(s.treatment_assignment) = 'placebo' THEN '0' ELSE s.group_number::VARCHAR END AS cohort,
    min(r.start_date) IS NOT NULL AS had_event,
    coalesce(min(r.start_date), any_value(s.followed_until)) - any_value(s.randomised_on) AS days
FROM subjects s
LEFT JOIN ae_records r
    ON r.randomisation_id = s.randomisation_id AND r.pt IS NOT NULL AND r.start_date >= s.randomised_on
GROUP BY ALL
), steps AS (
    SELECT cohort, days, count(*) FILTER (had_event) AS n_events,
        (SELECT count(*) FROM times u WHERE u.cohort = t.cohort AND u.days >= t.days) AS n_at_risk
    FROM times t GROUP BY cohort, days
)
SELECT cohort, days, n_at_risk, n_events,
    (SELECT product(1 - u.n_events / u.n_at_risk) FROM steps u WHERE u.cohort = t.cohort AND u.days <= t.days) AS event_free
FROM steps t WHERE n_events > 0
