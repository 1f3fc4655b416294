-- imbalance_report: DuckDB statement of the same result, after the common tables of submission_rules.sql.
WITH
report AS (
  SELECT submission_id, count(*) AS imbalance_count, CAST(least(count(*), 10) AS INTEGER) AS shown,
         'Found ' || count(*) || ' imbalance(s):' || chr(10) || chr(10) ||
         string_agg(CASE WHEN rank <= 10 THEN 'Cod: ' || cod || chr(10) || 'Segmentos: ' || segmentos || chr(10) || 'Mês: ' || month || chr(10) || 'RESULTADO = ' || (CASE WHEN round(CAST(resultado AS DECIMAL(38,10)), 2) < 0 THEN '-' ELSE '' END || 'R$' || chr(160) || translate(format('{:,.2f}', abs(round(CAST(resultado AS DECIMAL(38,10)), 2))), ',.', '.,')) || chr(10) || 'CONTABIL  = ' || (CASE WHEN round(CAST(contabil AS DECIMAL(38,10)), 2) < 0 THEN '-' ELSE '' END || 'R$' || chr(160) || translate(format('{:,.2f}', abs(round(CAST(contabil AS DECIMAL(38,10)), 2))), ',.', '.,')) || chr(10) || 'FICTICIO  = ' || (CASE WHEN round(CAST(ficticio AS DECIMAL(38,10)), 2) < 0 THEN '-' ELSE '' END || 'R$' || chr(160) || translate(format('{:,.2f}', abs(round(CAST(ficticio AS DECIMAL(38,10)), 2))), ',.', '.,')) || chr(10) || 'Diferença = ' || (CASE WHEN round(CAST(diff AS DECIMAL(38,10)), 2) < 0 THEN '-' ELSE '' END || 'R$' || chr(160) || translate(format('{:,.2f}', abs(round(CAST(diff AS DECIMAL(38,10)), 2))), ',.', '.,')) END, chr(10) || chr(10) ORDER BY rank) AS report
  FROM ranked GROUP BY submission_id
)
SELECT * FROM report
