WITH {{lookups}},
items AS (
    SELECT file_idx, family_pos, patent_pos, u.position, u.code
    FROM (SELECT file_idx, family_pos, patent_pos, unnest(list_transform(
              list_concat(coalesce(ipcs, []::VARCHAR[]), coalesce(cpcs, []::VARCHAR[])),
              lambda c, i: {'position': i, 'code': c})) AS u
          FROM patent_records)
)
SELECT DISTINCT i.file_idx, i.family_pos, i.patent_pos, CAST(i.position AS INTEGER) AS position, i.code, th.ids
FROM items i JOIN th ON th.k = lower(rtrim(i.code, ' '))
