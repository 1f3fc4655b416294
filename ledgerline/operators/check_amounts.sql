-- check_amounts: DuckDB statement of the same result, after the common tables of submission_rules.sql.
SELECT * FROM amount_issues
