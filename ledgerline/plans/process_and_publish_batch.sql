-- process_and_publish_batch: DuckDB statement of the same result, after the common tables of submission_rules.sql.
SELECT v.submission_id, v.accepted, v.first_rule, n.version, CAST(coalesce(c.inserted_rows, 0) AS BIGINT) AS inserted_rows
FROM verdict v LEFT JOIN next_versions n ON v.submission_id = n.submission_id LEFT JOIN counts c ON v.submission_id = c.submission_id
