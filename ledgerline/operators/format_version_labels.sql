-- format_version_labels: DuckDB statement of the same result, over the batch tables as views.
SELECT team_name, version,
  CASE WHEN max(updated_at) IS NULL THEN 'Version ' || version ELSE 'Version ' || version || ' - ' || strftime(max(updated_at), '%d/%m/%Y, %H:%M:%S') END AS label
FROM ledger GROUP BY team_name, version
