-- issue_text: DuckDB statement of the same result, after the common tables of submission_rules.sql.
WITH
report AS (
  SELECT submission_id, count(*) AS imbalance_count, CAST(least(count(*), 10) AS INTEGER) AS shown,
         'Found ' || count(*) || ' imbalance(s):' || chr(10) || chr(10) ||
         string_agg(CASE WHEN rank <= 10 THEN 'Cod: ' || cod || chr(10) || 'Segmentos: ' || segmentos || chr(10) || 'Mês: ' || month || chr(10) || 'RESULTADO = ' || (CASE WHEN round(CAST(resultado AS DECIMAL(38,10)), 2) < 0 THEN '-' ELSE '' END || 'R$' || chr(160) || translate(format('{:,.2f}', abs(round(CAST(resultado AS DECIMAL(38,10)), 2))), ',.', '.,')) || chr(10) || 'CONTABIL  = ' || (CASE WHEN round(CAST(contabil AS DECIMAL(38,10)), 2) < 0 THEN '-' ELSE '' END || 'R$' || chr(160) || translate(format('{:,.2f}', abs(round(CAST(contabil AS DECIMAL(38,10)), 2))), ',.', '.,')) || chr(10) || 'FICTICIO  = ' || (CASE WHEN round(CAST(ficticio AS DECIMAL(38,10)), 2) < 0 THEN '-' ELSE '' END || 'R$' || chr(160) || translate(format('{:,.2f}', abs(round(CAST(ficticio AS DECIMAL(38,10)), 2))), ',.', '.,')) || chr(10) || 'Diferença = ' || (CASE WHEN round(CAST(diff AS DECIMAL(38,10)), 2) < 0 THEN '-' ELSE '' END || 'R$' || chr(160) || translate(format('{:,.2f}', abs(round(CAST(diff AS DECIMAL(38,10)), 2))), ',.', '.,')) END, chr(10) || chr(10) ORDER BY rank) AS report
  FROM ranked GROUP BY submission_id
),
first_amount AS (
  SELECT submission_id, arg_min(sheet_name, [sheet_index, row_num, position]) AS sheet_name, arg_min(row_num, [sheet_index, row_num, position]) AS row_num,
         arg_min(label, [sheet_index, row_num, position]) AS label, arg_min(actual, [sheet_index, row_num, position]) AS actual
  FROM amount_issues GROUP BY 1
),
missing_names AS (SELECT submission_id, string_agg(sheet_name, ', ' ORDER BY sheet_order) AS names FROM missing GROUP BY 1)
SELECT v.submission_id, v.first_rule,
  CASE v.first_rule
    WHEN 'invalid_amount' THEN 'In sheet "' || f.sheet_name || '" on row ' || f.row_num || ': the value "' || coalesce(f.actual, '') || '" in column "' || f.label || '" => value should be type of number (numeric/decimal value).' || chr(10) || chr(10) || 'Column "' || f.label || '" contains non-numeric value "' || coalesce(f.actual, '') || '" at row ' || f.row_num || '. Expected a numeric value for date columns.'
    WHEN 'imbalance' THEN 'Balance validation failed: sheet "RESULTADO" must equal "CONTABIL" + "FICTICIO" for every Cod/Segmentos/mês.' || chr(10) || chr(10) || r.report
    ELSE 'Missing required sheets in Excel file' || chr(10) || chr(10) || 'The following sheets are required but were not found: ' || m.names
  END AS text
FROM verdict v
LEFT JOIN first_amount f ON v.submission_id = f.submission_id
LEFT JOIN report r ON v.submission_id = r.submission_id
LEFT JOIN missing_names m ON v.submission_id = m.submission_id
WHERE v.first_rule IN ('invalid_amount', 'imbalance', 'missing_sheet')
