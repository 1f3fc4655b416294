-- ledger_count: DuckDB statement of the same result, over the batch tables as views.
SELECT team_name, version, count(*) AS total, CAST(ceil(count(*) / 100.0) AS BIGINT) AS pages FROM ledger GROUP BY team_name, version
UNION ALL
SELECT team_name, CAST(NULL AS SMALLINT), count(*), CAST(ceil(count(*) / 100.0) AS BIGINT) FROM ledger GROUP BY team_name
