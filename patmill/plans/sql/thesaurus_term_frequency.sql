WITH {{numbered}},
cands AS (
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
        END), []::VARCHAR[]) AS t
    FROM cands
)
SELECT thesaurus_id, count(DISTINCT label) AS patents
FROM (SELECT label, unnest(t) AS thesaurus_id FROM terms)
GROUP BY thesaurus_id
