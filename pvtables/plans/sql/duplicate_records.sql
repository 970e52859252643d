-- record_id values delivered in two or more rows.
SELECT record_id, CAST(count(*) AS BIGINT) AS copies FROM ae_records GROUP BY record_id HAVING count(*) >= 2
