-- validate_submissions: DuckDB statement of the same result, after the common tables of submission_rules.sql.
SELECT v.submission_id, s.team_id, v.accepted, v.first_rule, CAST(v.issue_count AS BIGINT) AS issue_count,
  CAST(coalesce(i.valid_count, 0) AS BIGINT) AS valid_count, CAST(coalesce(i.invalid_count, 0) AS BIGINT) AS invalid_count
FROM verdict v JOIN submissions s ON v.submission_id = s.submission_id LEFT JOIN ingest i ON v.submission_id = i.submission_id
