WITH {{validated}},
d AS (
    SELECT DISTINCT pn, file_idx, family_pos, patent_pos, CAST(exported_at AS TIMESTAMP) AS exported_at,
           english_title, foreign_title, abstract, patent_priority
    FROM v WHERE pn IS NOT NULL AND pn <> ''
),
o AS (
    SELECT d.*,
        row_number() OVER w AS k,
        lag(file_idx) OVER w AS previous_file_idx,
        lag(family_pos) OVER w AS previous_family_pos,
        lag(patent_pos) OVER w AS previous_patent_pos,
        lag(exported_at) OVER w AS previous_exported_at,
        lag(english_title) OVER w AS p_english_title,
        lag(foreign_title) OVER w AS p_foreign_title,
        lag(abstract) OVER w AS p_abstract,
        lag(patent_priority) OVER w AS p_patent_priority
    FROM d
    WINDOW w AS (PARTITION BY pn ORDER BY exported_at, file_idx, family_pos, patent_pos)
)
SELECT pn, file_idx, family_pos, patent_pos, exported_at,
       previous_file_idx, previous_family_pos, previous_patent_pos, previous_exported_at,
       NOT (english_title IS NOT DISTINCT FROM p_english_title
            AND foreign_title IS NOT DISTINCT FROM p_foreign_title) AS title_changed,
       abstract IS DISTINCT FROM p_abstract AS abstract_changed,
       patent_priority IS DISTINCT FROM p_patent_priority AS priority_changed
FROM o WHERE k > 1
