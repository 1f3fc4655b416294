-- incremental_sync: DuckDB statement of the same result, over the batch tables as views.
SELECT cod, itens_periodo, segmentos, file_paths, sheet_name, team_name, dat_ref, value, CAST(version AS INTEGER) AS version, updated_at FROM ledger
