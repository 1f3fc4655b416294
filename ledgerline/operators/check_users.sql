-- check_users: DuckDB statement of the same result, over the batch tables as views.
WITH user_fail AS (
  SELECT record_id, 'id' AS rule FROM user_records WHERE NOT coalesce(length(regexp_replace(id, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) BETWEEN 1 AND 9, false)
  UNION ALL SELECT record_id, 'email' FROM user_records WHERE NOT coalesce(regexp_full_match(regexp_replace(email, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '[^@\t\n\x0B\f\r\x{85}\p{Z}]+@[^@.\t\n\x0B\f\r\x{85}\p{Z}]+(\.[^@.\t\n\x0B\f\r\x{85}\p{Z}]+)*\.\pL{2,}'), false)
  UNION ALL SELECT record_id, 'name' FROM user_records WHERE NOT coalesce(length(regexp_replace(name, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) >= 2, false)
  UNION ALL SELECT record_id, 'team' FROM user_records WHERE team_id IS NULL OR team_id NOT IN (SELECT id FROM teams WHERE id IS NOT NULL)
),
users AS (
  SELECT lower(regexp_replace(id, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS id,
         arg_max(regexp_replace(email, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), record_id) AS email, arg_max(regexp_replace(name, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), record_id) AS name, arg_max(team_id, record_id) AS team_id,
         arg_max(CASE WHEN coalesce(regexp_replace(role, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') = '' THEN 'user' ELSE regexp_replace(role, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END, record_id) AS role
  FROM user_records WHERE record_id NOT IN (SELECT record_id FROM user_fail) GROUP BY 1
)
SELECT * FROM user_fail
