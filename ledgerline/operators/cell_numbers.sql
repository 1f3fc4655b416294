-- cell_numbers: DuckDB statement of the same result, after the common tables of submission_rules.sql.
SELECT text, CASE WHEN text IS NULL THEN 0.0 WHEN ttxt <> '' THEN (CASE WHEN isfinite(TRY_CAST(ttxt AS DOUBLE)) THEN TRY_CAST(ttxt AS DOUBLE) END) WHEN regexp_full_match(text, '[\t\n\x0B\f\r\x{85}\p{Z}]*') THEN 0.0 END AS as_amount, CASE WHEN text IS NULL THEN NULL WHEN ttxt <> '' THEN (CASE WHEN NOT regexp_matches(regexp_extract(ttxt, '^[+-]?[0-9]*\.?[0-9]*', 0), '[1-9]') THEN 0 WHEN TRY_CAST(nullif(ttxt, '') AS DECIMAL(38,18)) = floor(TRY_CAST(nullif(ttxt, '') AS DECIMAL(38,18))) AND coalesce(TRY_CAST(nullif(ttxt, '') AS DECIMAL(38,30)) = floor(TRY_CAST(nullif(ttxt, '') AS DECIMAL(38,30))), true) AND NOT (TRY_CAST(nullif(ttxt, '') AS DECIMAL(38,18)) = 0 AND regexp_matches(regexp_extract(ttxt, '^[+-]?[0-9]*\.?[0-9]*', 0), '[1-9]')) AND TRY_CAST(nullif(ttxt, '') AS DECIMAL(38,18)) BETWEEN -9223372036854775808 AND 9223372036854775807 THEN CAST(TRY_CAST(nullif(ttxt, '') AS DECIMAL(38,18)) AS BIGINT) END) WHEN regexp_full_match(text, '[\t\n\x0B\f\r\x{85}\p{Z}]*') THEN 0 END AS as_code
FROM (SELECT text, regexp_extract(text, '^[\t\n\x0B\f\r\x{85}\p{Z}]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\t\n\x0B\f\r\x{85}\p{Z}]*$', 1) AS ttxt FROM (
  SELECT cod_raw AS text FROM drows UNION SELECT raw FROM cells) WHERE text IS NOT NULL)
