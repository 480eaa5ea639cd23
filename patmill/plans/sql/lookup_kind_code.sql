WITH {{lookups}}
SELECT DISTINCT r.file_idx, r.family_pos, r.patent_pos, kc.gc_kind_code AS normalized_kind_code
FROM patent_records r
LEFT JOIN kc ON kc.kc_c = lower(rtrim(r.country_code, ' ')) AND kc.kc_k = lower(rtrim(r.kind_code, ' '))
