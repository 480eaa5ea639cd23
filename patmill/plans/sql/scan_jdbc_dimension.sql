SELECT journal_id, journal_name, publisher_id FROM journal_catalog
