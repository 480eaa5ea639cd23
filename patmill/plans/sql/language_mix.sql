WITH {{validated}}
SELECT abstract_outcome, title_outcome, count(*) AS patents FROM v WHERE reason IS NULL GROUP BY ALL
