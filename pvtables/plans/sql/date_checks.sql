-- Event records with a missing or impossible date, first problem only.
SELECT DISTINCT record_id, start_date, end_date,
  CASE WHEN start_date IS NULL THEN 'start_missing'
       WHEN end_date < start_date THEN 'end_before_start'
       WHEN start_date > CAST(timezone('UTC', received_at) AS DATE) THEN 'start_after_received' END AS problem
FROM ae_records
WHERE pt IS NOT NULL AND (start_date IS NULL OR end_date < start_date
  OR start_date > CAST(timezone('UTC', received_at) AS DATE))
