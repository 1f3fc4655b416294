-- ingest_counts: DuckDB statement of the same result, after the common tables of submission_rules.sql.
SELECT submission_id, CAST(valid_count AS BIGINT) AS valid_count, CAST(invalid_count AS BIGINT) AS invalid_count FROM ingest
