WITH {{validated}}
SELECT v.country_code, v.kind_code, kc.gc_kind_code AS normalized_kind_code, count(*) AS records
FROM v JOIN kc ON kc.kc_c = lower(rtrim(v.country_code, ' ')) AND kc.kc_k = lower(rtrim(v.kind_code, ' '))
WHERE v.reason IS NULL AND kc.gc_kind_code <> v.kind_code
GROUP BY ALL
