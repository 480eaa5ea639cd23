WITH records AS (
    SELECT DISTINCT ON (file_idx, family_pos, patent_pos) file_idx, family_pos, patent_pos, pn, inventors
    FROM patent_records
),
people AS (
    SELECT row_number() OVER (ORDER BY file_idx, family_pos, patent_pos, i) AS person_id, pn,
           inventors[i].name AS name, inventors[i].address AS address
    FROM (SELECT *, unnest(range(1, len(inventors) + 1)) AS i FROM records)
)
SELECT 'people' AS table_name, person_id, NULL AS pn, name, address FROM people
UNION ALL SELECT 'links', person_id, pn, NULL, NULL FROM people
UNION ALL SELECT 'places', person_id, NULL, NULL, address FROM people WHERE address <> ''
