SELECT s.randomisation_id, CASE WHEN lower(s.treatment_assignment) = 'placebo' THEN '0' ELSE s.group_number::VARCHAR END AS cohort,
    min(r.start_date) IS NOT NULL AS had_event,
    coalesce(min(r.start_date), any_value(s.followed_until)) - any_value(s.randomised_on) AS days
FROM subjects s
LEFT JOIN ae_records r
    ON r.randomisation_id = s.randomisation_id AND r.pt IS NOT NULL AND r.start_date >= s.randomised_on
GROUP BY ALL
