jk_rows AS (
    SELECT country_code, kind_code, journal_id, row_number() OVER () AS rn FROM journal_keys
),
jk AS (
    SELECT country_code, kind_code, journal_id
    FROM (SELECT country_code, kind_code, journal_id, min(rn) AS rn FROM jk_rows GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY country_code, kind_code ORDER BY rn) = 1
),
cat_rows AS (
    SELECT journal_id, journal_name, publisher_id, row_number() OVER () AS rn FROM journal_catalog
),
cat_exact AS (
    SELECT journal_id, journal_name, publisher_id
    FROM (SELECT journal_id, journal_name, publisher_id, min(rn) AS rn FROM cat_rows GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY journal_id ORDER BY rn) = 1
),
cat AS (
    SELECT lower(rtrim(journal_id, ' ')) AS k, journal_name, publisher_id FROM cat_exact
    QUALIFY row_number() OVER (PARTITION BY lower(rtrim(journal_id, ' ')) ORDER BY journal_id) = 1
),
lang_rows AS (
    SELECT source_language_code, gc_language_code, language, charset, row_number() OVER () AS rn
    FROM language_codes
),
lang AS (
    SELECT lower(rtrim(source_language_code, ' ')) AS k, gc_language_code, language, charset
    FROM (SELECT source_language_code, gc_language_code, language, charset, min(rn) AS rn
          FROM lang_rows GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY lower(rtrim(source_language_code, ' ')) ORDER BY rn) = 1
),
kc_rows AS (
    SELECT country_code, kind_code, gc_kind_code, row_number() OVER () AS rn FROM kind_code_map
),
kc AS (
    SELECT lower(rtrim(country_code, ' ')) AS kc_c, lower(rtrim(kind_code, ' ')) AS kc_k, gc_kind_code
    FROM (SELECT country_code, kind_code, gc_kind_code, min(rn) AS rn FROM kc_rows GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY lower(rtrim(country_code, ' ')) || '|' || lower(rtrim(kind_code, ' '))
                               ORDER BY rn) = 1
),
th_rows AS (
    SELECT patent_code, id1, id2, id3, id4, id5, id6, id7, row_number() OVER () AS rn FROM thesaurus_codes
),
th AS (
    SELECT lower(rtrim(patent_code, ' ')) AS k, [id1, id2, id3, id4, id5, id6, id7] AS ids
    FROM (SELECT patent_code, id1, id2, id3, id4, id5, id6, id7, min(rn) AS rn FROM th_rows GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY lower(rtrim(patent_code, ' ')) ORDER BY rn) = 1
)
