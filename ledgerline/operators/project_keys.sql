-- project_keys: DuckDB statement of the same result, after the common tables of submission_rules.sql.
SELECT submission_id, sheet_index, row_num, cod, itens_periodo, segmentos, file_paths, segment_ok FROM drows
