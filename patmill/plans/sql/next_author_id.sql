SELECT CAST(coalesce(max(author_id), 0) + 1 AS BIGINT) AS next_author_id FROM loaded_authors
