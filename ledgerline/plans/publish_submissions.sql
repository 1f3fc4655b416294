-- publish_submissions: DuckDB statement of the same result, after the common tables of submission_rules.sql.
SELECT a.submission_id, a.team_name, n.version, CAST(coalesce(c.inserted_rows, 0) AS BIGINT) AS inserted_rows
FROM accepted_subs a LEFT JOIN next_versions n ON a.submission_id = n.submission_id LEFT JOIN counts c ON a.submission_id = c.submission_id
