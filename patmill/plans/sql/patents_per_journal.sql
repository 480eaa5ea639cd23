WITH {{validated}}
SELECT journal_id, any_value(publication_title) AS publication_title,
       CAST(any_value(publisher_id) AS BIGINT) AS publisher_id, count(*) AS patents
FROM v WHERE reason IS NULL GROUP BY journal_id
