-- Common tables of the submission rules, one step a table: readable workbooks, headers, typed rows and
-- cells, every issue, verdicts, and the versions that accepted submissions get.
WITH
readable AS (
  SELECT s.* FROM submissions s
  WHERE ends_with(s.file_name, '.xlsx')
    AND NOT EXISTS (SELECT 1 FROM workbook_sheets w WHERE w.submission_id = s.submission_id AND w.read_error IS NOT NULL)
),
req AS (
  SELECT w.submission_id, w.sheet_index, w.sheet_name,
         list_transform(w.headers, lambda h: coalesce(regexp_replace(h, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '')) AS hdrs
  FROM workbook_sheets w
  WHERE w.sheet_name IN ('RESULTADO','CONTABIL','FICTICIO','SALDO_MEDIO','SALDO_PONTA') AND w.submission_id IN (SELECT submission_id FROM readable)
),
hdr AS (
  SELECT submission_id, sheet_index, sheet_name, CAST(i - 1 AS INTEGER) AS position, hdrs[i] AS header
  FROM req, generate_series(1, coalesce(len(hdrs), 0)) AS g(i)
),
months AS (
  SELECT submission_id, sheet_index, sheet_name, position, label, CASE WHEN (CASE lower(substr(label, 1, 3)) WHEN 'jan' THEN 1 WHEN 'fev' THEN 2 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'abr' THEN 4 WHEN 'apr' THEN 4 WHEN 'mai' THEN 5 WHEN 'may' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'ago' THEN 8 WHEN 'aug' THEN 8 WHEN 'set' THEN 9 WHEN 'sep' THEN 9 WHEN 'out' THEN 10 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dez' THEN 12 WHEN 'dec' THEN 12 END) IS NOT NULL THEN make_date(CASE WHEN length(regexp_extract(label, '([0-9]+)$', 1)) = 4 THEN CAST(regexp_extract(label, '([0-9]+)$', 1) AS INTEGER) WHEN CAST(regexp_extract(label, '([0-9]+)$', 1) AS INTEGER) >= 69 THEN 1900 + CAST(regexp_extract(label, '([0-9]+)$', 1) AS INTEGER) ELSE 2000 + CAST(regexp_extract(label, '([0-9]+)$', 1) AS INTEGER) END, CASE lower(substr(label, 1, 3)) WHEN 'jan' THEN 1 WHEN 'fev' THEN 2 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'abr' THEN 4 WHEN 'apr' THEN 4 WHEN 'mai' THEN 5 WHEN 'may' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'ago' THEN 8 WHEN 'aug' THEN 8 WHEN 'set' THEN 9 WHEN 'sep' THEN 9 WHEN 'out' THEN 10 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dez' THEN 12 WHEN 'dec' THEN 12 END, 1) END AS month_date
  FROM (SELECT submission_id, sheet_index, sheet_name, position, header AS label FROM hdr) h
  WHERE regexp_full_match(label, '[A-Za-z]{3}[\t\n\x0B\f\r\x{85}\p{Z}]*/[\t\n\x0B\f\r\x{85}\p{Z}]*([0-9]{2}|[0-9]{4})')
),
keypos AS (
  SELECT submission_id, sheet_index, sheet_name,
         list_position(hdrs, 'Cod') - 1 AS cod_pos, list_position(hdrs, 'Itens / Período') - 1 AS label_pos,
         list_position(hdrs, 'Segmentos') - 1 AS seg_pos, list_position(hdrs, 'File_Paths') - 1 AS path_pos
  FROM req
),
drows0 AS (
  SELECT r.submission_id, k.sheet_name, r.sheet_index, r.row_num, r.cells, k.cod_pos, k.seg_pos,
         r.cells[k.cod_pos + 1] AS cod_raw,
         regexp_extract(r.cells[k.cod_pos + 1], '^[\t\n\x0B\f\r\x{85}\p{Z}]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\t\n\x0B\f\r\x{85}\p{Z}]*$', 1) AS cod_txt,
         coalesce(r.cells[k.label_pos + 1], '') AS itens_periodo,
         r.cells[k.seg_pos + 1] AS seg_raw,
         coalesce(r.cells[k.seg_pos + 1], '') AS segmentos,
         coalesce(r.cells[k.path_pos + 1], '') AS file_paths
  FROM sheet_rows r JOIN keypos k ON r.submission_id = k.submission_id AND r.sheet_index = k.sheet_index
),
drows AS (
  SELECT *, CASE WHEN cod_raw IS NULL THEN NULL WHEN cod_txt <> '' THEN (CASE WHEN NOT regexp_matches(regexp_extract(cod_txt, '^[+-]?[0-9]*\.?[0-9]*', 0), '[1-9]') THEN 0 WHEN TRY_CAST(nullif(cod_txt, '') AS DECIMAL(38,18)) = floor(TRY_CAST(nullif(cod_txt, '') AS DECIMAL(38,18))) AND coalesce(TRY_CAST(nullif(cod_txt, '') AS DECIMAL(38,30)) = floor(TRY_CAST(nullif(cod_txt, '') AS DECIMAL(38,30))), true) AND NOT (TRY_CAST(nullif(cod_txt, '') AS DECIMAL(38,18)) = 0 AND regexp_matches(regexp_extract(cod_txt, '^[+-]?[0-9]*\.?[0-9]*', 0), '[1-9]')) AND TRY_CAST(nullif(cod_txt, '') AS DECIMAL(38,18)) BETWEEN -9223372036854775808 AND 9223372036854775807 THEN CAST(TRY_CAST(nullif(cod_txt, '') AS DECIMAL(38,18)) AS BIGINT) END) WHEN regexp_full_match(cod_raw, '[\t\n\x0B\f\r\x{85}\p{Z}]*') THEN 0 END AS cod, segmentos IN ('Empresas I','Empresas II','Empresas III','Empresas I Massivo','Select','Select High','Agro Select','Governos','Universidades','Especial','Prospera','MEI') AS segment_ok FROM drows0
),
cells0 AS (
  SELECT d.submission_id, d.sheet_name, d.sheet_index, d.row_num, m.position, m.label, m.month_date,
         d.cod, d.segmentos, d.itens_periodo, d.file_paths, d.cells[m.position + 1] AS raw,
         regexp_extract(d.cells[m.position + 1], '^[\t\n\x0B\f\r\x{85}\p{Z}]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\t\n\x0B\f\r\x{85}\p{Z}]*$', 1) AS txt
  FROM drows d JOIN months m ON d.submission_id = m.submission_id AND d.sheet_index = m.sheet_index
),
cells AS (
  SELECT *, CASE WHEN raw IS NULL THEN 0.0 WHEN txt <> '' THEN (CASE WHEN isfinite(TRY_CAST(txt AS DOUBLE)) THEN TRY_CAST(txt AS DOUBLE) END) WHEN regexp_full_match(raw, '[\t\n\x0B\f\r\x{85}\p{Z}]*') THEN 0.0 END AS value, CASE WHEN txt <> '' THEN (CASE WHEN NOT regexp_matches(regexp_extract(txt, '^[+-]?[0-9]*\.?[0-9]*', 0), '[1-9]') THEN CAST(0 AS DECIMAL(38,10)) ELSE TRY_CAST(txt AS DECIMAL(38,10)) END) WHEN raw IS NULL OR regexp_full_match(raw, '[\t\n\x0B\f\r\x{85}\p{Z}]*') THEN CAST(0 AS DECIMAL(38,10)) END AS amount FROM cells0
),
key_issues AS (
  SELECT submission_id, sheet_name, sheet_index, row_num, 'Cod' AS field, cod_pos AS position, cod_raw AS actual FROM drows WHERE cod IS NULL
  UNION ALL
  SELECT submission_id, sheet_name, sheet_index, row_num, 'Segmentos', seg_pos, seg_raw FROM drows WHERE NOT segment_ok
),
amount_issues AS (
  SELECT submission_id, sheet_name, sheet_index, row_num, position, label, raw AS actual FROM cells WHERE value IS NULL
),
range_issues AS (
  SELECT submission_id, 'unknown_team' AS rule, CAST(NULL AS INTEGER) AS sheet_index, CAST(NULL AS INTEGER) AS row_num, CAST(NULL AS INTEGER) AS position
  FROM readable WHERE team_id NOT IN (SELECT id FROM teams WHERE id IS NOT NULL) OR team_id IS NULL
  UNION ALL
  SELECT submission_id, 'cod_range', sheet_index, row_num, CAST(NULL AS INTEGER) FROM drows WHERE cod IS NOT NULL AND (cod < -32768 OR cod > 32767)
  UNION ALL
  SELECT submission_id, 'value_range', sheet_index, row_num, position FROM cells WHERE value IS NOT NULL AND abs(round(value, 10)) >= 1e28
),
eligible AS (
  SELECT submission_id FROM readable
  WHERE submission_id NOT IN (SELECT submission_id FROM key_issues)
    AND submission_id NOT IN (SELECT submission_id FROM amount_issues)
    AND submission_id NOT IN (SELECT submission_id FROM range_issues WHERE rule = 'value_range')
),
sheet_sums AS (
  SELECT submission_id, cod, segmentos, label AS month,
         CAST(sum(CASE WHEN sheet_name = 'RESULTADO' THEN amount ELSE 0 END) AS DECIMAL(38,10)) AS resultado,
         CAST(sum(CASE WHEN sheet_name = 'CONTABIL' THEN amount ELSE 0 END) AS DECIMAL(38,10)) AS contabil,
         CAST(sum(CASE WHEN sheet_name = 'FICTICIO' THEN amount ELSE 0 END) AS DECIMAL(38,10)) AS ficticio
  FROM cells
  WHERE sheet_name IN ('RESULTADO','CONTABIL','FICTICIO') AND submission_id IN (SELECT submission_id FROM eligible)
  GROUP BY ALL
),
imbalances AS (
  SELECT *, CAST(resultado - (contabil + ficticio) AS DECIMAL(38,10)) AS diff FROM sheet_sums
  WHERE abs(resultado - (contabil + ficticio)) > 0.01
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY submission_id ORDER BY abs(diff) DESC, cod, segmentos, month) AS INTEGER) AS rank FROM imbalances
),
missing AS (
  SELECT r.submission_id, v.sheet_name, v.sheet_order
  FROM readable r CROSS JOIN (VALUES ('RESULTADO', 1), ('CONTABIL', 2), ('FICTICIO', 3), ('SALDO_MEDIO', 4), ('SALDO_PONTA', 5)) v(sheet_name, sheet_order)
  WHERE NOT EXISTS (SELECT 1 FROM workbook_sheets w WHERE w.submission_id = r.submission_id AND w.sheet_name = v.sheet_name)
),
month_issues AS (
  SELECT submission_id, 'no_months' AS kind, CAST(NULL AS INTEGER) AS sheet_index, CAST(NULL AS INTEGER) AS position, CAST(NULL AS VARCHAR) AS label
  FROM readable WHERE submission_id NOT IN (SELECT submission_id FROM months)
  UNION ALL
  SELECT submission_id, 'unknown_month', sheet_index, position, label FROM months WHERE month_date IS NULL
  UNION ALL
  SELECT m.submission_id, 'repeated_month', m.sheet_index, m.position, m.label FROM months m
  WHERE EXISTS (SELECT 1 FROM months p WHERE p.submission_id = m.submission_id AND p.sheet_index = m.sheet_index AND p.position < m.position AND lower(p.label) = lower(m.label))
),
unsupported AS (
  SELECT s.submission_id, s.file_name,
         CASE WHEN NOT ends_with(s.file_name, '.xlsx') THEN 'unsupported_file' ELSE 'unreadable_file' END AS rule,
         CASE WHEN ends_with(s.file_name, '.xlsx') THEN e.read_error END AS detail
  FROM submissions s LEFT JOIN (SELECT submission_id, arg_min(read_error, sheet_index) AS read_error FROM workbook_sheets WHERE read_error IS NOT NULL GROUP BY 1) e
    ON s.submission_id = e.submission_id
  WHERE NOT ends_with(s.file_name, '.xlsx') OR e.read_error IS NOT NULL
),
all_issues AS (
  SELECT submission_id, rule, [1, 0, 0, 0, 0] AS ord FROM unsupported
  UNION ALL SELECT submission_id, 'invalid_key', [2, sheet_index, row_num, CASE WHEN field = 'Cod' THEN 0 ELSE 1 END, 0] FROM key_issues
  UNION ALL SELECT submission_id, 'invalid_amount', [2, sheet_index, row_num, 2, position] FROM amount_issues
  UNION ALL SELECT submission_id, 'imbalance', [3, rank, 0, 0, 0] FROM ranked
  UNION ALL SELECT submission_id, 'missing_sheet', [4, sheet_order, 0, 0, 0] FROM missing
  UNION ALL SELECT submission_id, kind, [5, CASE WHEN kind = 'no_months' THEN 0 ELSE 1 END, coalesce(sheet_index, -1), coalesce(position, -1), 0] FROM month_issues
  UNION ALL SELECT submission_id, rule, [6, CASE rule WHEN 'unknown_team' THEN 0 WHEN 'cod_range' THEN 1 ELSE 2 END, coalesce(sheet_index, -1), coalesce(row_num, -1), coalesce(position, -1)] FROM range_issues
),
verdict AS (
  SELECT s.submission_id, i.n IS NULL AS accepted, i.first_rule, CASE WHEN i.n IS NOT NULL THEN 'critical' END AS severity, coalesce(i.n, 0) AS issue_count
  FROM submissions s LEFT JOIN (SELECT submission_id, count(*) AS n, arg_min(rule, ord) AS first_rule FROM all_issues GROUP BY 1) i
    ON s.submission_id = i.submission_id
),
rowflags AS (
  SELECT d.submission_id, d.sheet_index, d.row_num,
         (d.cod IS NULL OR NOT d.segment_ok OR EXISTS (SELECT 1 FROM amount_issues a WHERE a.submission_id = d.submission_id AND a.sheet_index = d.sheet_index AND a.row_num = d.row_num)) AS invalid
  FROM drows d
),
ingest AS (
  SELECT r.submission_id, coalesce(count(f.row_num) FILTER (WHERE NOT f.invalid), 0) AS valid_count, coalesce(count(f.row_num) FILTER (WHERE f.invalid), 0) AS invalid_count
  FROM readable r LEFT JOIN rowflags f ON r.submission_id = f.submission_id GROUP BY r.submission_id
),
team_names AS (
  SELECT s.submission_id, s.team_id, t.name AS team_name, t.id IS NOT NULL AS known
  FROM submissions s LEFT JOIN teams t ON s.team_id = t.id
),
accepted_subs AS (
  SELECT s.submission_id, s.submitted_at, n.team_name FROM submissions s
  JOIN verdict v ON s.submission_id = v.submission_id AND v.accepted
  JOIN team_names n ON s.submission_id = n.submission_id
),
nonzero AS (
  SELECT c.* FROM cells c WHERE c.value IS NOT NULL AND c.value <> 0 AND c.submission_id IN (SELECT submission_id FROM accepted_subs)
),
counts AS (SELECT submission_id, count(*) AS inserted_rows FROM nonzero GROUP BY 1),
versions AS (
  SELECT a.submission_id, a.team_name, CAST(row_number() OVER (PARTITION BY a.team_name ORDER BY a.submitted_at, a.submission_id) AS INTEGER) AS rank
  FROM accepted_subs a WHERE a.submission_id IN (SELECT submission_id FROM counts)
),
next_versions AS (
  SELECT v.submission_id, v.team_name, v.rank, CAST(coalesce(b.base, 0) + v.rank AS INTEGER) AS version
  FROM versions v LEFT JOIN (SELECT team_name, max(version) AS base FROM ledger GROUP BY 1) b ON v.team_name = b.team_name
)
