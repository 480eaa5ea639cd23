WITH {{numbered}}
SELECT CAST(author_id AS BIGINT) AS author_id, address FROM parties WHERE address IS NOT NULL AND address <> ''
