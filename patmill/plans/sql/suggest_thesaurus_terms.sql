WITH {{numbered}},
cands AS (
    SELECT ci.label, list(th.ids ORDER BY ci.joint_position) AS id_lists
    FROM code_items ci JOIN th ON th.k = lower(rtrim(ci.code, ' '))
    WHERE ci.copy_no = 1
    GROUP BY ci.label
),
terms AS (
    SELECT label, unnest(list_reduce(id_lists, lambda acc, ids: list_concat(acc,
        CASE WHEN coalesce(list_position(list_transform(ids, lambda x, i:
                      x IS NULL OR x = '' OR list_contains(acc, x) OR list_contains(ids[1:i - 1], x)), true), 0) = 0
             THEN ids
             ELSE ids[1:list_position(list_transform(ids, lambda x, i:
                      x IS NULL OR x = '' OR list_contains(acc, x) OR list_contains(ids[1:i - 1], x)), true) - 1]
        END), []::VARCHAR[])) AS thesaurus_id
    FROM cands
),
codes AS (
    SELECT DISTINCT label, lower(rtrim(code, ' ')) AS code FROM code_items ci
    WHERE copy_no = 1 AND code IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM th WHERE th.k = lower(rtrim(ci.code, ' ')))
),
pairs AS (SELECT code, thesaurus_id, count(*) AS together FROM codes JOIN terms USING (label) GROUP BY ALL),
scored AS (
    SELECT code, thesaurus_id, together, together / (c.n + t.n - together) AS score
    FROM pairs JOIN (SELECT code, count(*) AS n FROM codes GROUP BY code) c USING (code)
               JOIN (SELECT thesaurus_id, count(*) AS n FROM terms GROUP BY thesaurus_id) t USING (thesaurus_id)
)
SELECT code, row_number() OVER (PARTITION BY code ORDER BY score DESC, thesaurus_id) AS rank,
       thesaurus_id, together, score
FROM scored
QUALIFY rank <= 5
