-- version_history: DuckDB statement of the same result, over the batch tables as views.
SELECT team_name, version, max(updated_at) AS last_updated, count(*) AS row_count FROM ledger GROUP BY team_name, version
