-- clean_user_ids: DuckDB statement of the same result, over the batch tables as views.
SELECT raw, lower(regexp_replace(raw, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS clean FROM (
  SELECT id AS raw FROM user_records UNION SELECT user_id FROM logins) WHERE raw IS NOT NULL
