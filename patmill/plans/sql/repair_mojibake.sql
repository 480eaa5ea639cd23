SELECT DISTINCT file_idx, family_pos, patent_pos, CAST(u.i AS INTEGER) AS position,
       replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(u.text, 'Î±', 'α'), 'Î²', 'β'), 'Î³', 'γ'), 'IÂ´', 'δ'), 'Îµ', 'ε'), 'Î¶', 'ζ'), 'Î·', 'η'), 'Î¹', 'ι'), 'Îº', 'κ'), 'Î»', 'λ'), 'Î¼', 'μ'), 'Ïƒ', 'σ'), 'Ï‰', 'ω'), 'â€²', 'ʹ'), 'â€³', 'ʺ'), 'Â®', '®'), 'Â±', '±'), 'Â©', '©'), 'â€“', '-'), 'â€”', '-'), 'Ã—', 'x'), 'Â°', '°') AS text
FROM (SELECT file_idx, family_pos, patent_pos,
             unnest(list_transform(abstracts, lambda a, i: {'i': i, 'text': a.text})) AS u
      FROM patent_records)
