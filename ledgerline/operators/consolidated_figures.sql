-- consolidated_figures: DuckDB statement of the same result, over the batch tables as views.
SELECT cod, segmentos, dat_ref, count(DISTINCT team_name) AS team_count,
       CAST(coalesce(sum(value) FILTER (sheet_name = 'RESULTADO'), 0) AS DECIMAL(38,10)) AS resultado,
       CAST(coalesce(sum(value) FILTER (sheet_name = 'CONTABIL'), 0) AS DECIMAL(38,10)) AS contabil,
       CAST(coalesce(sum(value) FILTER (sheet_name = 'FICTICIO'), 0) AS DECIMAL(38,10)) AS ficticio,
       CAST(coalesce(sum(value) FILTER (sheet_name = 'SALDO_MEDIO'), 0) AS DECIMAL(38,10)) AS saldo_medio,
       CAST(coalesce(sum(value) FILTER (sheet_name = 'SALDO_PONTA'), 0) AS DECIMAL(38,10)) AS saldo_ponta
FROM ledger l
WHERE team_name IN (SELECT name FROM teams)
  AND version = (SELECT max(version) FROM ledger m WHERE m.team_name = l.team_name)
GROUP BY cod, segmentos, dat_ref
