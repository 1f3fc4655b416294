-- missing_reports: DuckDB statement of the same result, over the batch tables as views.
WITH latest AS (
  SELECT team_name, max(version) AS version FROM ledger WHERE team_name IN (SELECT name FROM teams) GROUP BY team_name
), held AS (SELECT DISTINCT team_name, dat_ref, sheet_name FROM ledger JOIN latest USING (team_name, version)),
sheets AS (SELECT * FROM (VALUES (1, 'RESULTADO'), (2, 'CONTABIL'), (3, 'FICTICIO'), (4, 'SALDO_MEDIO'), (5, 'SALDO_PONTA')) s(place, sheet_name)),
owed AS (
  SELECT id, name, dat_ref, place, sheet_name FROM teams CROSS JOIN (SELECT DISTINCT dat_ref FROM held) CROSS JOIN sheets
  WHERE (name, dat_ref, sheet_name) NOT IN (SELECT (team_name, dat_ref, sheet_name) FROM held)
)
SELECT o.id AS team_id, o.name AS team_name, o.dat_ref, l.version AS latest_version, list(o.sheet_name ORDER BY place) AS missing_sheets
FROM owed o LEFT JOIN latest l ON l.team_name = o.name GROUP BY ALL
