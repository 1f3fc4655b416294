-- select_sheets: DuckDB statement of the same result, after the common tables of submission_rules.sql.
SELECT q.submission_id, q.sheet_index, q.sheet_name,
  CAST((SELECT count(*) FROM sheet_rows r WHERE r.submission_id = q.submission_id AND r.sheet_index = q.sheet_index) AS BIGINT) AS data_rows
FROM req q
