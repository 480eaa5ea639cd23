SELECT DISTINCT file_idx, family_pos, patent_pos, CAST(u.i AS INTEGER) AS position,
       regexp_replace(coalesce(u.text, ''), '[\x00-\x1f\x7f-\x9f]', '', 'g') AS text
FROM (SELECT file_idx, family_pos, patent_pos,
             unnest(list_transform(abstracts, lambda a, i: {'i': i, 'text': a.text})) AS u
      FROM patent_records)
