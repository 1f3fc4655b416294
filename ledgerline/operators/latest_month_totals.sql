-- latest_month_totals: DuckDB statement of the same result, over the batch tables as views.
SELECT team_name, version, sheet_name, dat_ref, CAST(sum(value) AS DECIMAL(38,10)) AS total, count(*) AS row_count
FROM ledger l
WHERE version = (SELECT max(version) FROM ledger m WHERE m.team_name = l.team_name)
GROUP BY team_name, version, sheet_name, dat_ref
