SELECT DISTINCT country_code, kind_code, journal_id FROM journal_keys
