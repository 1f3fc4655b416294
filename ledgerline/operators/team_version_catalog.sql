-- team_version_catalog: DuckDB statement of the same result, over the batch tables as views.
WITH h AS (SELECT team_name, version, max(updated_at) AS last_updated FROM ledger GROUP BY 1, 2),
p AS (SELECT team_name, count(*) AS versions, max(version) AS latest_version, arg_max(last_updated, version) AS last_updated FROM h GROUP BY 1)
SELECT t.id, t.name, coalesce(p.versions, 0) AS versions, p.latest_version, p.last_updated
FROM teams t LEFT JOIN p ON p.team_name = t.name WHERE t.id IS NOT NULL AND t.name IS NOT NULL
