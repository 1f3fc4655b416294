-- filter_ledger: DuckDB statement of the same result, over the batch tables as views.
SELECT cod, itens_periodo, segmentos, file_paths, sheet_name, team_name, dat_ref, value, version, updated_at FROM ledger WHERE team_name = 'Varejo Região Norte'
