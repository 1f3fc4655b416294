-- attach_team: DuckDB statement of the same result, over the batch tables as views.
SELECT s.submission_id, s.team_id, t.name AS team_name, t.id IS NOT NULL AS known FROM submissions s LEFT JOIN teams t ON s.team_id = t.id
