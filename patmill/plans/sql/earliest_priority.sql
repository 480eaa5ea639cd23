WITH p AS (
    SELECT file_idx, family_pos, patent_pos,
           list_sort(list_transform(priorities, lambda x, i: {'d': x.date, 'i': i, 'n': x.number}))[1] AS w
    FROM patent_records
    WHERE priorities IS NOT NULL AND len(priorities) > 0
      AND len(list_filter(priorities, lambda x: x.date IS NULL)) = 0
)
SELECT DISTINCT file_idx, family_pos, patent_pos, w.n || ' (' || w.d || ')' AS patent_priority FROM p
