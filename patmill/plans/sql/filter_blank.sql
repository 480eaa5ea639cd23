SELECT DISTINCT file_idx, family_pos, patent_pos, CAST(u.i AS INTEGER) AS entry_no, u.address
FROM (SELECT file_idx, family_pos, patent_pos,
             unnest(list_transform(inventors, lambda p, i: {'i': i, 'address': p.address})) AS u
      FROM patent_records)
WHERE u.address IS NOT NULL AND u.address <> ''
