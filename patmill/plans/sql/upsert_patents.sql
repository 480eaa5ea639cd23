WITH {{validated}},
acc AS (
    SELECT * FROM v WHERE reason IS NULL AND pn <> ''
),
newest AS (
    SELECT * FROM acc
    QUALIFY row_number() OVER (PARTITION BY patent_number
                               ORDER BY exported_at DESC, file_idx DESC, family_pos DESC, patent_pos DESC) = 1
),
named AS (
    SELECT patent_number, min((file_idx, family_pos, patent_pos)) AS first_pos,
        (SELECT min(label) FROM loaded_patents l WHERE l.patent_number = acc.patent_number) AS old_label
    FROM acc GROUP BY patent_number
),
numbers AS (
    SELECT *, row_number() OVER (PARTITION BY old_label IS NULL ORDER BY first_pos)
        + (SELECT coalesce(max(TRY_CAST(substr(label, 3) AS HUGEINT)) FILTER (WHERE regexp_full_match(label, 'PB[0-9]+')), 0)
           FROM loaded_patents) AS n
    FROM named
)
SELECT coalesce(old_label, 'PB' || CASE WHEN length(CAST(n AS VARCHAR)) < 6 THEN lpad(CAST(n AS VARCHAR), 6, '0')
                                        ELSE CAST(n AS VARCHAR) END) AS label,
    patent_number, old_label IS NOT NULL AS was_loaded, file_idx, family_pos, patent_pos,
    english_title, foreign_title, abstract
FROM newest JOIN numbers USING (patent_number)
