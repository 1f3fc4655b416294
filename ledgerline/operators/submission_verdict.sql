-- submission_verdict: DuckDB statement of the same result, after the common tables of submission_rules.sql.
SELECT submission_id, accepted, first_rule, severity, CAST(issue_count AS BIGINT) AS issue_count FROM verdict
