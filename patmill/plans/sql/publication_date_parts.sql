WITH d AS (
    SELECT file_idx, family_pos, patent_pos,
           CASE WHEN length(publication_date) = 8 AND regexp_full_match(publication_date, '[0-9]{8}')
                     AND substr(publication_date, 1, 4) <> '0000'
                THEN CAST(try_strptime(publication_date, '%Y%m%d') AS DATE) END AS dp
    FROM patent_records
)
SELECT DISTINCT file_idx, family_pos, patent_pos, dp AS date_published,
       CAST(year(dp) AS INTEGER) AS publication_date_year, CAST(month(dp) AS INTEGER) AS publication_date_month,
       CAST(day(dp) AS INTEGER) AS publication_date_day, dp IS NOT NULL AS valid
FROM d
