WITH {{validated}}
SELECT DISTINCT file_idx, family_pos, patent_pos, journal_id, journal_found AS found, publication_title,
       CAST(publisher_id AS BIGINT) AS publisher_id
FROM v WHERE journal_id IS NOT NULL
