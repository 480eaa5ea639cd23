WITH {{numbered}},
copies AS (SELECT v.*, row_number() OVER () AS row_id FROM v),
rejects AS (
    SELECT file_idx, family_pos, patent_pos, 'reject' AS severity, reason,
        concat_ws(': ', coalesce(pn, ''), coalesce(country_code, ''), coalesce(kind_code, ''),
            CASE reason
                WHEN 'MALFORMED_PARTIES' THEN 'Give both party lists, with a name for every party'
                WHEN 'MALFORMED_KEYS' THEN 'Add the missing country or kind code'
                WHEN 'NO_JOURNAL_ID' THEN 'Add a journal key for this country and kind'
                WHEN 'JOURNAL_NOT_FOUND' THEN 'Add journal ' || coalesce(journal_id, '') || ' to the journal catalog'
                WHEN 'MALFORMED_ABSTRACTS' THEN 'Give the abstract list, with a language for every abstract'
                WHEN 'UNKNOWN_ABSTRACT_LANGUAGE' THEN 'Add abstract language ' || coalesce(CASE WHEN len(a_foreign) = 1 THEN a_foreign[1].lang END, '') || ' to the language codes'
                WHEN 'MULTIPLE_FOREIGN_ABSTRACTS' THEN 'Keep one foreign abstract or add an English one'
                WHEN 'MALFORMED_TITLES' THEN 'Give the title list, with a language for every title'
                WHEN 'NO_TITLE' THEN 'Add a title'
                WHEN 'NON_LATIN_TITLE' THEN 'Add a title in English or another language in Latin script'
                WHEN 'NO_PATENT_NUMBER' THEN 'Add the publication number'
                WHEN 'MALFORMED_PRIORITIES' THEN 'Give at least one priority, each with number and date'
                WHEN 'BAD_PUBLICATION_DATE' THEN 'Give the publication date as yyyyMMdd'
                WHEN 'MALFORMED_LANGUAGES' THEN 'Give the description list, with a language for every text'
                WHEN 'MALFORMED_CODES' THEN 'Add the missing IPC or CPC list'
            END) AS line
    FROM copies WHERE reason IS NOT NULL AND reason <> 'NO_ABSTRACT'
),
no_parties AS (
    SELECT file_idx, family_pos, patent_pos, 'warning' AS severity, 'NO_PARTIES' AS reason,
        concat_ws(': ', coalesce(pn, ''), coalesce(country_code, ''), coalesce(kind_code, ''),
                  'Record names no assignee and no inventor') AS line
    FROM copies
    WHERE assignees IS NOT NULL AND inventors IS NOT NULL AND len(assignees) = 0 AND len(inventors) = 0
),
langs AS (
    SELECT u.file_idx, u.family_pos, u.patent_pos, 'warning' AS severity, 'UNKNOWN_LANGUAGE' AS reason,
        concat_ws(': ', coalesce(n.pn, ''), coalesce(n.country_code, ''), coalesce(n.kind_code, ''),
                  'Add language ' || coalesce(u.lang, '') || ' to the language codes') AS line
    FROM unknown_langs u JOIN numbered n ON n.label = u.label
)
SELECT file_idx, family_pos, patent_pos, severity, reason, line FROM rejects
UNION ALL SELECT file_idx, family_pos, patent_pos, severity, reason, line FROM no_parties
UNION ALL SELECT file_idx, family_pos, patent_pos, severity, reason, line FROM langs
