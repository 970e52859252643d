-- Events, late events (received over 30 days after onset) and largest lag per cohort and month.
WITH pooled AS (
  SELECT *,
    CASE WHEN lower(treatment_assignment) = 'placebo' THEN '0' ELSE CAST(group_number AS VARCHAR) END AS cohort,
    CASE WHEN lower(treatment_assignment) = 'placebo' THEN 'Placebo' ELSE group_label END AS cohort_label
  FROM ae_records
)
SELECT cohort, CAST(date_trunc('month', start_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS n_events,
  CAST(count(*) FILTER (WHERE epoch_us(received_at) > (CAST(start_date AS DATE) - DATE '1970-01-01' + 30) * 86400000000) AS BIGINT) AS n_late,
  CAST(max(CAST(timezone('UTC', received_at) AS DATE) - start_date) AS INTEGER) AS max_lag_days
FROM pooled WHERE pt IS NOT NULL GROUP BY ALL
