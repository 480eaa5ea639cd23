{{lookups}},
rec AS (
    SELECT r.*,
        coalesce(list_position(list_transform(abstracts, lambda x: x.lang = 'en'), true), 0) AS a_en,
        coalesce(list_position(list_transform(abstracts, lambda x: x.lang IS NULL), true), 0) AS a_null,
        list_filter(abstracts, lambda x: x.lang <> 'en' AND x.lang <> 'mt') AS a_foreign,
        list_filter(abstracts, lambda x: x.lang = 'mt') AS a_mt,
        coalesce(list_position(list_transform(titles, lambda x: x.lang = 'en'), true), 0) AS t_en,
        coalesce(list_position(list_transform(titles, lambda x: x.lang IS NULL), true), 0) AS t_null,
        list_sort(list_transform(priorities, lambda p, i: {'d': p.date, 'i': i, 'n': p.number}))[1] AS prio,
        CASE WHEN length(publication_date) = 8 AND regexp_full_match(publication_date, '[0-9]{8}')
                  AND substr(publication_date, 1, 4) <> '0000'
             THEN CAST(try_strptime(publication_date, '%Y%m%d') AS DATE) END AS pub_date
    FROM patent_records r
),
rec_j AS (
    SELECT rec.*,
        CASE WHEN rec.country_code IS NOT NULL AND rec.kind_code IS NOT NULL
             THEN coalesce(jx.journal_id, jd.journal_id) END AS journal_id,
        jx.journal_id AS jx_id
    FROM rec
    LEFT JOIN jk jx ON jx.country_code = rec.country_code AND jx.kind_code = rec.kind_code
    LEFT JOIN jk jd ON jd.country_code = rec.country_code AND jd.kind_code = ''
),
rec_l AS (
    SELECT rec_j.*,
        CASE WHEN journal_id IS NOT NULL THEN jx_id IS NULL END AS used_default,
        CASE WHEN journal_id IS NOT NULL THEN cat.k IS NOT NULL END AS journal_found,
        cat.journal_name AS publication_title,
        cat.publisher_id AS publisher_id,
        la.k AS la_k, la.charset AS la_charset,
        lt.k AS lt_k, lt.charset AS lt_charset,
        abstracts IS NULL OR (a_null > 0 AND (a_en = 0 OR a_null < a_en)) AS abstracts_malformed,
        titles IS NULL OR (t_null > 0 AND (t_en = 0 OR t_null < t_en)) AS titles_malformed,
        priorities IS NULL OR len(priorities) = 0
            OR len(list_filter(priorities, lambda p: p.date IS NULL)) > 0 OR prio.n IS NULL AS priorities_malformed
    FROM rec_j
    LEFT JOIN cat ON cat.k = lower(rtrim(rec_j.journal_id, ' '))
    LEFT JOIN lang la ON la.k = lower(rtrim(CASE WHEN len(a_foreign) = 1 THEN a_foreign[1].lang END, ' '))
    LEFT JOIN lang lt ON lt.k = lower(rtrim(titles[1].lang, ' '))
),
rec_o AS (
    SELECT rec_l.*,
        CASE WHEN abstracts_malformed THEN NULL
             WHEN a_en > 0 THEN 'english'
             WHEN len(a_foreign) = 0 THEN 'no_abstract'
             WHEN len(a_foreign) > 1 THEN 'multiple_foreign'
             WHEN la_k IS NULL THEN 'unknown_language'
             WHEN la_charset = 'latin' THEN 'latin'
             ELSE 'non_latin' END AS abstract_outcome,
        CASE WHEN titles_malformed THEN NULL
             WHEN t_en > 0 THEN 'english'
             WHEN len(titles) = 0 THEN 'no_title'
             WHEN lt_k IS NULL THEN 'unknown'
             WHEN lt_charset = 'latin' THEN 'foreign'
             ELSE 'non_latin' END AS title_outcome,
        pn || ' ' || kind_code AS patent_number,
        CASE WHEN NOT priorities_malformed THEN prio.n || ' (' || prio.d || ')' END AS patent_priority
    FROM rec_l
),
v AS (
    SELECT rec_o.*,
        CASE abstract_outcome
             WHEN 'english' THEN abstracts[a_en].text
             WHEN 'latin' THEN CASE WHEN len(a_mt) > 0
                                    THEN a_foreign[1].text || ' Translation: ' || a_mt[1].text
                                    ELSE a_foreign[1].text END
             WHEN 'non_latin' THEN a_mt[1].text END AS abstract,
        CASE WHEN title_outcome = 'english' THEN titles[t_en].text END AS english_title,
        CASE WHEN title_outcome = 'foreign' THEN titles[1].text END AS foreign_title,
        CASE
            WHEN assignees IS NULL OR inventors IS NULL
                 OR len(list_filter(assignees, lambda p: p.name IS NULL)) > 0
                 OR len(list_filter(inventors, lambda p: p.name IS NULL)) > 0 THEN 'MALFORMED_PARTIES'
            WHEN country_code IS NULL OR kind_code IS NULL THEN 'MALFORMED_KEYS'
            WHEN journal_id IS NULL THEN 'NO_JOURNAL_ID'
            WHEN NOT journal_found THEN 'JOURNAL_NOT_FOUND'
            WHEN abstracts_malformed THEN 'MALFORMED_ABSTRACTS'
            WHEN abstract_outcome = 'unknown_language' THEN 'UNKNOWN_ABSTRACT_LANGUAGE'
            WHEN abstract_outcome = 'no_abstract' THEN 'NO_ABSTRACT'
            WHEN abstract_outcome = 'multiple_foreign' THEN 'MULTIPLE_FOREIGN_ABSTRACTS'
            WHEN titles_malformed THEN 'MALFORMED_TITLES'
            WHEN title_outcome = 'no_title' THEN 'NO_TITLE'
            WHEN title_outcome = 'non_latin' THEN 'NON_LATIN_TITLE'
            WHEN pn IS NULL THEN 'NO_PATENT_NUMBER'
            WHEN priorities_malformed THEN 'MALFORMED_PRIORITIES'
            WHEN pub_date IS NULL THEN 'BAD_PUBLICATION_DATE'
            WHEN description_langs IS NULL
                 OR len(list_filter(description_langs, lambda x: x IS NULL)) > 0
                 OR len(list_filter(abstracts, lambda x: x.lang IS NULL)) > 0 THEN 'MALFORMED_LANGUAGES'
            WHEN ipcs IS NULL OR cpcs IS NULL THEN 'MALFORMED_CODES'
        END AS reason
    FROM rec_o
)
