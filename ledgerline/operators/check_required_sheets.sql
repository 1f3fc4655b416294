-- check_required_sheets: DuckDB statement of the same result, after the common tables of submission_rules.sql.
SELECT submission_id, sheet_name, CAST(sheet_order AS INTEGER) AS sheet_order FROM missing
