WITH {{numbered}},
th_cands AS (
    SELECT ci.label, list(th.ids ORDER BY ci.joint_position) AS id_lists
    FROM code_items ci JOIN th ON th.k = lower(rtrim(ci.code, ' '))
    GROUP BY ci.label
),
terms AS (
    SELECT label, list_reduce(id_lists, lambda acc, ids: list_concat(acc,
        CASE WHEN coalesce(list_position(list_transform(ids, lambda x, i:
                      x IS NULL OR x = '' OR list_contains(acc, x) OR list_contains(ids[1:i - 1], x)), true), 0) = 0
             THEN ids
             ELSE ids[1:list_position(list_transform(ids, lambda x, i:
                      x IS NULL OR x = '' OR list_contains(acc, x) OR list_contains(ids[1:i - 1], x)), true) - 1]
        END), []::VARCHAR[]) AS terms
    FROM th_cands
),
authors AS (
    SELECT label, list({'author_type': author_type, 'author_name': author_name, 'address': nullif(address, '')}
                       ORDER BY author_type, entry_no) AS authors
    FROM parties GROUP BY label
),
languages AS (
    SELECT label, list({'summary_source': summary_source, 'language_code': language_code, 'language': language}
                       ORDER BY summary_source DESC, entry_no) AS languages
    FROM known_langs GROUP BY label
),
codes AS (
    SELECT label, list({'code_type': code_type, 'code': code} ORDER BY joint_position) AS codes
    FROM code_items GROUP BY label
)
SELECT label, pn || ' ' || kind_code AS patent_number, publication_title, english_title, foreign_title, abstract,
       pub_date AS date_published, coalesce(authors, []) AS authors, coalesce(languages, []) AS languages,
       coalesce(terms, []) AS terms, coalesce(codes, []) AS codes
FROM numbered
LEFT JOIN authors USING (label) LEFT JOIN languages USING (label)
LEFT JOIN terms USING (label) LEFT JOIN codes USING (label)
