-- batch_worst_imbalances: DuckDB statement of the same result, after the common tables of submission_rules.sql.
SELECT CAST(row_number() OVER (ORDER BY abs(diff) DESC, submission_id, cod, segmentos, month) AS INTEGER) AS rank,
  submission_id, cod, segmentos, month, resultado, contabil, ficticio, diff
FROM imbalances ORDER BY abs(diff) DESC, submission_id, cod, segmentos, month LIMIT 100
