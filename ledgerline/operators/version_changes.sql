-- version_changes: DuckDB statement of the same result, over the batch tables as views.
WITH v AS (SELECT DISTINCT team_name, version FROM ledger),
latest AS (SELECT team_name, max(version) AS latest_version FROM v GROUP BY 1),
prev AS (
  SELECT v.team_name, l.latest_version, max(v.version) AS previous_version
  FROM v JOIN latest l ON v.team_name = l.team_name WHERE v.version < l.latest_version GROUP BY 1, 2
),
cur AS (
  SELECT l.team_name, sheet_name, cod, segmentos, itens_periodo, file_paths, dat_ref, sum(value) AS value
  FROM ledger l JOIN prev p ON l.team_name = p.team_name AND l.version = p.latest_version GROUP BY ALL
),
old AS (
  SELECT l.team_name, sheet_name, cod, segmentos, itens_periodo, file_paths, dat_ref, sum(value) AS value
  FROM ledger l JOIN prev p ON l.team_name = p.team_name AND l.version = p.previous_version GROUP BY ALL
)
SELECT coalesce(c.team_name, o.team_name) AS team_name,
       coalesce(c.sheet_name, o.sheet_name) AS sheet_name, coalesce(c.cod, o.cod) AS cod,
       coalesce(c.segmentos, o.segmentos) AS segmentos, coalesce(c.itens_periodo, o.itens_periodo) AS itens_periodo,
       coalesce(c.file_paths, o.file_paths) AS file_paths, coalesce(c.dat_ref, o.dat_ref) AS dat_ref,
       p.previous_version, p.latest_version,
       CAST(o.value AS DECIMAL(38,10)) AS previous_value, CAST(c.value AS DECIMAL(38,10)) AS latest_value,
       CASE WHEN o.value IS NULL THEN 'added' WHEN c.value IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM cur c
FULL JOIN old o ON c.team_name = o.team_name AND c.sheet_name = o.sheet_name AND c.cod = o.cod AND c.segmentos = o.segmentos
  AND c.itens_periodo = o.itens_periodo AND c.file_paths = o.file_paths AND c.dat_ref = o.dat_ref
JOIN prev p ON p.team_name = coalesce(c.team_name, o.team_name)
WHERE o.value IS NULL OR c.value IS NULL OR o.value <> c.value
