-- upsert_teams: DuckDB statement of the same result, over the batch tables as views.
WITH ok AS (SELECT DISTINCT * FROM team_changes WHERE coalesce(regexp_replace(name, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') <> ''),
w AS (SELECT id, arg_max(name, change_id) AS name FROM ok GROUP BY id)
SELECT coalesce(t.id, w.id) AS id, coalesce(w.name, t.name) AS name FROM teams t FULL JOIN w ON t.id = w.id
