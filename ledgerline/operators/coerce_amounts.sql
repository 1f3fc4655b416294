-- coerce_amounts: DuckDB statement of the same result, after the common tables of submission_rules.sql.
SELECT submission_id, sheet_index, row_num, position, label, raw, value FROM cells
