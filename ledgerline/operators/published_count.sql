-- published_count: DuckDB statement of the same result, after the common tables of submission_rules.sql.
SELECT n.submission_id, n.version, CAST(c.inserted_rows AS BIGINT) AS inserted_rows FROM next_versions n JOIN counts c ON n.submission_id = c.submission_id
