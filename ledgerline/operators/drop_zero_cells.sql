-- drop_zero_cells: DuckDB statement of the same result, after the common tables of submission_rules.sql.
SELECT submission_id, sheet_name, sheet_index, row_num, position, cod, segmentos, itens_periodo, file_paths, label, month_date, value FROM cells WHERE value IS NOT NULL AND value <> 0
