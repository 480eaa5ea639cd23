WITH d AS (
    SELECT DISTINCT file_idx, family_pos, patent_pos, u.i, u.name
    FROM (SELECT file_idx, family_pos, patent_pos,
                 unnest(list_transform(assignees, lambda a, i: {'i': i, 'name': a.name})) AS u
          FROM patent_records)
    WHERE u.name IS NOT NULL
)
SELECT name AS assignee, count(DISTINCT (file_idx, family_pos, patent_pos)) AS patents,
       count(*) AS occurrences
FROM d GROUP BY name
