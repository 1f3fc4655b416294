-- format_brl_amounts: DuckDB statement of the same result, after the common tables of submission_rules.sql.
SELECT submission_id, cod, segmentos, month, (CASE WHEN round(CAST(resultado AS DECIMAL(38,10)), 2) < 0 THEN '-' ELSE '' END || 'R$' || chr(160) || translate(format('{:,.2f}', abs(round(CAST(resultado AS DECIMAL(38,10)), 2))), ',.', '.,')) AS resultado_brl, (CASE WHEN round(CAST(contabil AS DECIMAL(38,10)), 2) < 0 THEN '-' ELSE '' END || 'R$' || chr(160) || translate(format('{:,.2f}', abs(round(CAST(contabil AS DECIMAL(38,10)), 2))), ',.', '.,')) AS contabil_brl, (CASE WHEN round(CAST(ficticio AS DECIMAL(38,10)), 2) < 0 THEN '-' ELSE '' END || 'R$' || chr(160) || translate(format('{:,.2f}', abs(round(CAST(ficticio AS DECIMAL(38,10)), 2))), ',.', '.,')) AS ficticio_brl, (CASE WHEN round(CAST(diff AS DECIMAL(38,10)), 2) < 0 THEN '-' ELSE '' END || 'R$' || chr(160) || translate(format('{:,.2f}', abs(round(CAST(diff AS DECIMAL(38,10)), 2))), ',.', '.,')) AS diff_brl FROM imbalances
