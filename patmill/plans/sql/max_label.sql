SELECT CAST(coalesce(max(TRY_CAST(substr(label, 3) AS HUGEINT)) FILTER (WHERE regexp_full_match(label, 'PB[0-9]+')), 0)
            AS BIGINT) AS max_label_number
FROM loaded_patents
