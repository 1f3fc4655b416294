-- forecast_history: DuckDB statement of the same result, over the batch tables as views.
WITH versions AS (
  SELECT team_name, version, max(updated_at) AS published FROM ledger WHERE team_name IN (SELECT name FROM teams)
  GROUP BY team_name, version HAVING max(updated_at) IS NOT NULL
), months AS (
  SELECT unnest(generate_series(date_trunc('month', min(published)) + INTERVAL 1 MONTH, date_trunc('month', max(published)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH))::DATE AS as_of
  FROM versions
), stands AS (
  SELECT as_of, team_name, max(version) AS version FROM months JOIN versions ON published < as_of GROUP BY as_of, team_name
)
SELECT as_of, sheet_name, dat_ref, CAST(sum(value) AS DECIMAL(38,10)) AS total, count(DISTINCT team_name) AS team_count
FROM ledger JOIN stands USING (team_name, version) GROUP BY as_of, sheet_name, dat_ref
