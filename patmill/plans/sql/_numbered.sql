{{validated}},
ml AS (
    SELECT coalesce(max(TRY_CAST(substr(label, 3) AS HUGEINT)) FILTER (WHERE regexp_full_match(label, 'PB[0-9]+')), 0) AS m
    FROM loaded_patents
),
na AS (SELECT coalesce(max(author_id), 0) + 1 AS s FROM loaded_authors),
acc AS (
    SELECT v.*, row_number() OVER (ORDER BY file_idx, family_pos, patent_pos) AS seq
    FROM v WHERE reason IS NULL
),
acc2 AS (
    SELECT acc.*, ml.m + seq AS label_no,
        'PB' || CASE WHEN length(CAST(ml.m + seq AS VARCHAR)) < 6 THEN lpad(CAST(ml.m + seq AS VARCHAR), 6, '0')
                     ELSE CAST(ml.m + seq AS VARCHAR) END AS label,
        row_number() OVER (PARTITION BY file_idx, family_pos, patent_pos ORDER BY seq) AS copy_no,
        len(assignees) + len(inventors) AS n_parties
    FROM acc, ml
),
numbered AS (
    SELECT acc2.*,
        na.s + coalesce(sum(n_parties) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
            AS author_base
    FROM acc2, na
),
parties AS (
    SELECT label, file_idx, family_pos, patent_pos, copy_no, author_base + u.party_idx AS author_id,
           u.author_type, u.entry_no, u.author_name, u.address
    FROM (SELECT numbered.*, unnest(list_concat(
              list_transform(assignees, lambda p, i: {'author_type': 'pa', 'entry_no': i, 'party_idx': i - 1,
                                                      'author_name': p.name, 'address': p.address}),
              list_transform(inventors, lambda p, i: {'author_type': 'pi', 'entry_no': i,
                                                      'party_idx': len(assignees) + i - 1,
                                                      'author_name': p.name, 'address': p.address}))) AS u
          FROM numbered)
),
lang_items AS (
    SELECT label, file_idx, family_pos, patent_pos, copy_no, u.src AS summary_source, u.position, u.lang
    FROM (SELECT numbered.*, unnest(list_concat(
              list_transform(abstracts, lambda x, i: {'src': 'u', 'position': i, 'lang': x.lang}),
              list_transform(description_langs, lambda x, i: {'src': 'o', 'position': i, 'lang': x}))) AS u
          FROM numbered)
),
known_langs AS (
    SELECT li.*, lang.gc_language_code AS language_code, lang.language,
        row_number() OVER (PARTITION BY label, summary_source ORDER BY position) AS entry_no
    FROM lang_items li JOIN lang ON lang.k = lower(rtrim(li.lang, ' '))
    WHERE li.lang <> 'mt'
),
unknown_langs AS (
    SELECT li.* FROM lang_items li
    WHERE (li.lang <> 'mt' OR li.lang IS NULL)
      AND NOT EXISTS (SELECT 1 FROM lang WHERE lang.k = lower(rtrim(li.lang, ' ')))
),
code_items AS (
    SELECT label, file_idx, family_pos, patent_pos, copy_no, u.code_type, u.position, u.joint_position, u.code
    FROM (SELECT numbered.*, unnest(list_concat(
              list_transform(coalesce(ipcs, []::VARCHAR[]), lambda c, i: {'code_type': 'IPC', 'position': i, 'joint_position': i, 'code': c}),
              list_transform(coalesce(cpcs, []::VARCHAR[]), lambda c, i: {'code_type': 'CPC', 'position': i, 'joint_position': i + len(coalesce(ipcs, []::VARCHAR[])), 'code': c}))) AS u
          FROM numbered)
)
