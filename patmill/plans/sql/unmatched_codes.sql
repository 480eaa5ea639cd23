WITH {{numbered}}
SELECT label, CAST(joint_position AS INTEGER) AS position, code AS "Code" FROM code_items ci
WHERE NOT EXISTS (SELECT 1 FROM th WHERE th.k = lower(rtrim(ci.code, ' ')))
