-- Subject incidence of every term among events of special interest (aesi = 'Yes'), against all cohort subjects.
WITH pooled AS (
  SELECT *,
    CASE WHEN lower(treatment_assignment) = 'placebo' THEN '0' ELSE CAST(group_number AS VARCHAR) END AS cohort,
    CASE WHEN lower(treatment_assignment) = 'placebo' THEN 'Placebo' ELSE group_label END AS cohort_label
  FROM ae_records
), denominators AS (
  SELECT cohort, cohort_label,
    count(DISTINCT subject_id) + max(CASE WHEN subject_id IS NULL THEN 1 ELSE 0 END) AS denominator
  FROM pooled GROUP BY cohort, cohort_label
), terms AS (
  SELECT DISTINCT pt FROM pooled WHERE pt IS NOT NULL AND aesi = 'Yes'
), counts AS (
  SELECT pt, cohort, count(DISTINCT subject_id) + max(CASE WHEN subject_id IS NULL THEN 1 ELSE 0 END) AS n
  FROM pooled WHERE pt IS NOT NULL AND aesi = 'Yes' GROUP BY pt, cohort
), cells AS (
  SELECT t.pt AS item, d.cohort, d.cohort_label, coalesce(x.n, 0) AS n, d.denominator
  FROM terms t CROSS JOIN denominators d LEFT JOIN counts x ON x.pt = t.pt AND x.cohort = d.cohort
  UNION ALL SELECT 'Number of subjects', cohort, cohort_label, denominator, denominator FROM denominators
), margin AS (
  SELECT item, 'All' AS cohort, 'All' AS cohort_label, sum(n) AS n, sum(denominator) AS denominator
  FROM cells GROUP BY item
), ranked AS (
  SELECT item, row_number() OVER (ORDER BY n DESC, item) AS row_order FROM margin
), all_rows AS (
  SELECT * FROM cells UNION ALL SELECT * FROM margin
), shares AS (
  SELECT *, CAST(n AS DOUBLE) / denominator * 100 AS p FROM all_rows
)
SELECT s.item, s.cohort, s.cohort_label, CAST(s.n AS BIGINT) AS n, CAST(s.denominator AS BIGINT) AS denominator,
  CASE WHEN s.denominator = 0 THEN NULL
       WHEN s.p - floor(s.p * 10) / 10 < ceil(s.p * 10) / 10 - s.p
         OR (s.p - floor(s.p * 10) / 10 = ceil(s.p * 10) / 10 - s.p AND floor(s.p * 10) % 2 = 0)
       THEN floor(s.p * 10) / 10 ELSE ceil(s.p * 10) / 10 END AS pct,
  CAST(r.row_order AS INTEGER) AS row_order
FROM shares s JOIN ranked r USING (item)
