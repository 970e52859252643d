-- Event frequency of common terms computed separately for each study.
WITH pooled AS (
  SELECT *,
    CASE WHEN lower(treatment_assignment) = 'placebo' THEN '0' ELSE CAST(group_number AS VARCHAR) END AS cohort,
    CASE WHEN lower(treatment_assignment) = 'placebo' THEN 'Placebo' ELSE group_label END AS cohort_label
  FROM ae_records
), denominators AS (
  SELECT study_code, cohort, cohort_label, count(pt) AS denominator
  FROM pooled GROUP BY study_code, cohort, cohort_label
), common AS (
  SELECT study_code, pt FROM pooled WHERE pt IS NOT NULL GROUP BY study_code, pt
  HAVING count(DISTINCT subject_id) + max(CASE WHEN subject_id IS NULL THEN 1 ELSE 0 END) >= 2
), counts AS (
  SELECT p.study_code, p.pt, p.cohort, count(*) AS n
  FROM pooled p JOIN common c ON c.study_code = p.study_code AND c.pt = p.pt
  GROUP BY p.study_code, p.pt, p.cohort
), cells AS (
  SELECT c.study_code, c.pt AS item, d.cohort, d.cohort_label, coalesce(x.n, 0) AS n, d.denominator
  FROM common c JOIN denominators d ON d.study_code = c.study_code
  LEFT JOIN counts x ON x.study_code = c.study_code AND x.pt = c.pt AND x.cohort = d.cohort
  UNION ALL SELECT study_code, 'Number of adverse events', cohort, cohort_label, denominator, denominator FROM denominators
), margin AS (
  SELECT study_code, item, 'All' AS cohort, 'All' AS cohort_label, sum(n) AS n, sum(denominator) AS denominator
  FROM cells GROUP BY study_code, item
), ranked AS (
  SELECT study_code, item, row_number() OVER (PARTITION BY study_code ORDER BY n DESC, item) AS row_order FROM margin
), all_rows AS (
  SELECT * FROM cells UNION ALL SELECT * FROM margin
), shares AS (
  SELECT *, CAST(n AS DOUBLE) / denominator * 100 AS p FROM all_rows
)
SELECT s.study_code, s.item, s.cohort, s.cohort_label, CAST(s.n AS BIGINT) AS n, CAST(s.denominator AS BIGINT) AS denominator,
  CASE WHEN s.denominator = 0 THEN NULL
       WHEN s.p - floor(s.p * 10) / 10 < ceil(s.p * 10) / 10 - s.p
         OR (s.p - floor(s.p * 10) / 10 = ceil(s.p * 10) / 10 - s.p AND floor(s.p * 10) % 2 = 0)
       THEN floor(s.p * 10) / 10 ELSE ceil(s.p * 10) / 10 END AS pct,
  CAST(r.row_order AS INTEGER) AS row_order
FROM shares s JOIN ranked r USING (study_code, item)
