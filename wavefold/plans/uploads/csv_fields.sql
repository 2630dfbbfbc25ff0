-- Every record's unquoted fields; null if the record is not valid CSV.
SELECT *,
       CASE WHEN regexp_full_match(csv_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+')
            THEN list_transform(
                regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
                lambda field: CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END)
       END AS fields
FROM survey_csv
