-- uses: csv_fields, check_csv_headers, judged_records
WITH headers AS (
    SELECT file_id, generate_subscripts(fields, 1)::INTEGER AS column_no, unnest(fields) AS header_text
    FROM csv_fields JOIN check_csv_headers USING (file_id)
    WHERE record_no = 0 AND status = 'accepted'
), cells AS (
    SELECT file_id, generate_subscripts(fields, 1)::INTEGER AS column_no, unnest(fields) AS text
    FROM judged_records WHERE reason IS NULL
)
SELECT file_id, column_no, header_text, count(text) AS n_values,
       CASE WHEN count(text) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(text, '[+-]?[0-9]+') AND TRY_CAST(text AS INTEGER) IS NOT NULL) THEN 'int'
            WHEN bool_and(regexp_full_match(text, '[+-]?[0-9]+') AND TRY_CAST(text AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN'))
                THEN 'double'
            ELSE 'string' END AS inferred_type
FROM headers LEFT JOIN (SELECT * FROM cells WHERE text <> '') USING (file_id, column_no)
GROUP BY file_id, column_no, header_text
