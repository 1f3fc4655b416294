-- union_sheets: DuckDB statement of the same result, after the common tables of submission_rules.sql.
SELECT submission_id, sheet_name, sheet_index, row_num, cells FROM drows
