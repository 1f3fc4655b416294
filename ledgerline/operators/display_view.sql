-- display_view: DuckDB statement of the same result, over the batch tables as views.
WITH page AS (
  SELECT row_number() OVER (ORDER BY dat_ref DESC, cod, sheet_name, segmentos, itens_periodo, file_paths, value, updated_at) AS position, *
  FROM ledger
  WHERE team_name = 'Varejo Região Norte' AND version = (SELECT max(version) FROM ledger WHERE team_name = 'Varejo Região Norte')
)
SELECT CAST(position AS BIGINT) AS position, cod AS "Código", itens_periodo AS "Itens/Período", segmentos AS "Segmentos",
       file_paths AS "Caminho Arquivo", sheet_name AS "Planilha", strftime(dat_ref, '%d/%m/%Y') AS "Data Ref",
       (CASE WHEN round(value, 2) < 0 THEN '-' ELSE '' END) || translate(format('{:,.2f}', abs(round(value, 2))), ',.', '.,') AS "Valor",
       version AS "Versão"
FROM page WHERE position <= 100
