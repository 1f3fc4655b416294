-- month_label_dates: DuckDB statement of the same result, over the batch tables as views.
SELECT label, CASE WHEN (CASE lower(substr(label, 1, 3)) WHEN 'jan' THEN 1 WHEN 'fev' THEN 2 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'abr' THEN 4 WHEN 'apr' THEN 4 WHEN 'mai' THEN 5 WHEN 'may' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'ago' THEN 8 WHEN 'aug' THEN 8 WHEN 'set' THEN 9 WHEN 'sep' THEN 9 WHEN 'out' THEN 10 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dez' THEN 12 WHEN 'dec' THEN 12 END) IS NOT NULL THEN make_date(CASE WHEN length(regexp_extract(label, '([0-9]+)$', 1)) = 4 THEN CAST(regexp_extract(label, '([0-9]+)$', 1) AS INTEGER) WHEN CAST(regexp_extract(label, '([0-9]+)$', 1) AS INTEGER) >= 69 THEN 1900 + CAST(regexp_extract(label, '([0-9]+)$', 1) AS INTEGER) ELSE 2000 + CAST(regexp_extract(label, '([0-9]+)$', 1) AS INTEGER) END, CASE lower(substr(label, 1, 3)) WHEN 'jan' THEN 1 WHEN 'fev' THEN 2 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'abr' THEN 4 WHEN 'apr' THEN 4 WHEN 'mai' THEN 5 WHEN 'may' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'ago' THEN 8 WHEN 'aug' THEN 8 WHEN 'set' THEN 9 WHEN 'sep' THEN 9 WHEN 'out' THEN 10 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dez' THEN 12 WHEN 'dec' THEN 12 END, 1) END AS month_date, count(*) AS occurrences
FROM (SELECT coalesce(regexp_replace(h, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS label FROM workbook_sheets, unnest(headers) AS u(h))
WHERE regexp_full_match(label, '[A-Za-z]{3}[\t\n\x0B\f\r\x{85}\p{Z}]*/[\t\n\x0B\f\r\x{85}\p{Z}]*([0-9]{2}|[0-9]{4})')
GROUP BY label
