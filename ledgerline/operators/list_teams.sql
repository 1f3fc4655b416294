-- list_teams: DuckDB statement of the same result, over the batch tables as views.
SELECT id, name FROM teams WHERE id IS NOT NULL AND name IS NOT NULL
