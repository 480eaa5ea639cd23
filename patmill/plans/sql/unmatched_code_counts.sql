WITH {{numbered}},
u AS (
    SELECT label, code FROM code_items ci
    WHERE NOT EXISTS (SELECT 1 FROM th WHERE th.k = lower(rtrim(ci.code, ' ')))
)
SELECT code AS "Code", count(*) AS occurrences, count(DISTINCT label) AS patents FROM u GROUP BY code
