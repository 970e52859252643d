-- A day opens an episode if no report covers it or the day before, other than those that start on it.
WITH reports AS (
    SELECT DISTINCT record_id, subject_id, pt, start_date AS a,
        CASE WHEN end_date IS NULL THEN DATE '9999-12-31' ELSE greatest(start_date, end_date) END AS b
    FROM ae_records WHERE pt IS NOT NULL AND start_date IS NOT NULL
), opening AS (
    SELECT DISTINCT subject_id, pt, a FROM reports r
    WHERE NOT EXISTS (
        SELECT 1 FROM reports o
        WHERE o.subject_id IS NOT DISTINCT FROM r.subject_id AND o.pt = r.pt AND o.a < r.a AND o.b >= r.a - 1
    )
), placed AS (
    SELECT r.subject_id, r.pt, r.record_id, r.b, max(o.a) AS episode_start
    FROM reports r JOIN opening o ON o.subject_id IS NOT DISTINCT FROM r.subject_id AND o.pt = r.pt AND o.a <= r.a
    GROUP BY ALL
)
SELECT subject_id, pt, episode_start, nullif(max(b), DATE '9999-12-31') AS episode_end, count(DISTINCT record_id) AS n_records
FROM placed GROUP BY subject_id, pt, episode_start
