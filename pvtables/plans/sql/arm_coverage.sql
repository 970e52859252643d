-- AE cohort codes against the planned arms, before pooling.
WITH found AS (
  SELECT group_number,
    list_sort(list(DISTINCT group_label) FILTER (WHERE group_label IS NOT NULL)) AS labels_in_data,
    count(DISTINCT subject_id) + max(CASE WHEN subject_id IS NULL THEN 1 ELSE 0 END) AS subjects,
    count(pt) AS events
  FROM ae_records GROUP BY group_number
)
SELECT coalesce(f.group_number, a.group_number) AS group_number, a.group_number IS NOT NULL AS planned,
  a.group_label AS planned_label, coalesce(f.labels_in_data, []) AS labels_in_data,
  coalesce(f.labels_in_data = [a.group_label], false) AS label_matches,
  CAST(coalesce(f.subjects, 0) AS BIGINT) AS subjects, CAST(coalesce(f.events, 0) AS BIGINT) AS events
FROM found f FULL JOIN arms a ON f.group_number = a.group_number
