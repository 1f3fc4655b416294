-- discover_months: DuckDB statement of the same result, after the common tables of submission_rules.sql.
SELECT submission_id, sheet_index, position, label, month_date FROM months
