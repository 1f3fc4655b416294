-- stage_page: DuckDB statement of the same result, after the common tables of submission_rules.sql.
SELECT submission_id, sheet_index, row_num,
  CAST(ceil(row_number() OVER (PARTITION BY submission_id ORDER BY sheet_index, row_num) / 50.0) AS INTEGER) AS page
FROM drows WHERE submission_id IN (SELECT submission_id FROM verdict WHERE accepted)
