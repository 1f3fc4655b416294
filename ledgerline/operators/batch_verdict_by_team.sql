-- batch_verdict_by_team: DuckDB statement of the same result, after the common tables of submission_rules.sql.
SELECT s.team_id, v.first_rule, count(*) AS submissions, max(s.submitted_at) AS last_submitted_at
FROM submissions s JOIN verdict v ON s.submission_id = v.submission_id GROUP BY s.team_id, v.first_rule
