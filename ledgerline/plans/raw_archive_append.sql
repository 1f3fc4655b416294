-- raw_archive_append: DuckDB statement of the same result, after the common tables of submission_rules.sql.
SELECT s.team_id, r.submission_id, w.sheet_name AS sheet, r.row_num, w.headers, r.cells
FROM sheet_rows r JOIN workbook_sheets w ON r.submission_id = w.submission_id AND r.sheet_index = w.sheet_index
JOIN readable s ON r.submission_id = s.submission_id
