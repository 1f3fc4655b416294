-- team_workbooks: DuckDB statement of the same result, over the batch tables as views.
WITH latest AS (
  SELECT t.id, l.* FROM ledger l JOIN teams t ON t.name = l.team_name
  WHERE version = (SELECT max(version) FROM ledger o WHERE o.team_name = l.team_name)
), months AS (SELECT DISTINCT id, dat_ref FROM latest),
keys AS (SELECT DISTINCT id, sheet_name, cod, itens_periodo, segmentos, file_paths FROM latest),
cells AS (
  SELECT k.*, m.dat_ref, CAST(coalesce(sum(value), 0) AS DECIMAL(38,10)) AS total
  FROM keys k JOIN months m USING (id) LEFT JOIN latest l USING (id, sheet_name, cod, itens_periodo, segmentos, file_paths, dat_ref) GROUP BY ALL
)
SELECT id AS team_id, sheet_name, cod, itens_periodo, segmentos, file_paths,
  map(list(['Jan','Fev','Mar','Abr','Mai','Jun','Jul','Ago','Set','Out','Nov','Dez'][month(dat_ref)] || '/' || year(dat_ref) ORDER BY dat_ref), list(total ORDER BY dat_ref)) AS amounts
FROM cells GROUP BY ALL
