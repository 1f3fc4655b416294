-- stage_write: DuckDB statement of the same result, after the common tables of submission_rules.sql.
SELECT d.submission_id, d.sheet_name, d.sheet_index, d.row_num, d.cod, d.itens_periodo, d.segmentos, d.file_paths,
  coalesce((SELECT list({'label': c.label, 'value': c.value} ORDER BY c.position) FROM cells c
            WHERE c.submission_id = d.submission_id AND c.sheet_index = d.sheet_index AND c.row_num = d.row_num), []) AS months
FROM drows d WHERE d.submission_id IN (SELECT submission_id FROM verdict WHERE accepted)
