WITH serious AS (
    SELECT year(received_at)::INT AS year, pt, CASE WHEN lower(treatment_assignment) = 'placebo' THEN '0' ELSE group_number::VARCHAR END AS cohort FROM ae_records WHERE pt IS NOT NULL AND sae = 'Yes'
), years AS (
    SELECT unnest(range(min(year(received_at)), max(year(received_at)) + 1))::INT AS year FROM ae_records
)
SELECT y.year, s.pt, s.cohort, count(*) FILTER (s.year = y.year) AS n_interval, count(*) AS n_cumulative
FROM years y JOIN serious s ON s.year <= y.year GROUP BY ALL
