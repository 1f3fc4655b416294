-- unchanged_resends: DuckDB statement of the same result, after the common tables of submission_rules.sql.
WITH
bags AS (
  SELECT c.submission_id, s.team_id, count(*) AS row_count,
         md5(string_agg(line, chr(10) ORDER BY line)) AS bag
  FROM (SELECT submission_id, CAST([CAST(cod AS VARCHAR), itens_periodo, segmentos, file_paths, sheet_name,
               CAST(month_date AS VARCHAR), CAST(amount AS VARCHAR)] AS VARCHAR) AS line FROM nonzero) c
  JOIN submissions s ON s.submission_id = c.submission_id
  GROUP BY 1, 2
),
copies AS (
  SELECT submission_id, team_id, row_count,
         min(submission_id) OVER (PARTITION BY team_id, row_count, bag) AS first_submission_id,
         row_number() OVER (PARTITION BY team_id, row_count, bag ORDER BY submission_id) AS copy_number
  FROM bags
)
SELECT submission_id, team_id, first_submission_id, copy_number, row_count FROM copies WHERE copy_number > 1
