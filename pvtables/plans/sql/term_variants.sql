-- Exact terms sharing a trimmed, lower-cased key with another spelling.
WITH terms AS (
  SELECT pt, lower(trim(pt, E' \t\n\r\x0B\f')) AS term_key, count(*) AS n_rows
  FROM ae_records WHERE pt IS NOT NULL GROUP BY pt
)
SELECT term_key, pt, CAST(n_rows AS BIGINT) AS n_rows FROM terms
WHERE term_key IN (SELECT term_key FROM terms GROUP BY term_key HAVING count(*) >= 2)
