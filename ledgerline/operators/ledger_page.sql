-- ledger_page: DuckDB statement of the same result, over the batch tables as views.
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY dat_ref DESC, cod, team_name, version, sheet_name, segmentos, itens_periodo, file_paths, value, updated_at NULLS LAST) AS BIGINT) AS position, cod, itens_periodo, segmentos, file_paths, sheet_name, team_name, dat_ref, value, version, updated_at
  FROM ledger
) WHERE position BETWEEN 1001 AND 2000
