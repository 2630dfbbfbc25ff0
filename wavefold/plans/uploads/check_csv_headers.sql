-- uses: csv_fields
WITH expected AS (
    SELECT wave, list(header_text) AS texts, list({name: field_name, text: header_text}) AS questions
    FROM wave_headers GROUP BY wave
), compared AS (
    SELECT file_id, wave, fields, texts,
           list_sort([question.name FOR question IN questions IF NOT list_contains(fields, question.text)]) AS missing,
           list_sort(list_distinct([field FOR field IN fields IF NOT list_contains(texts, field)])) AS unexpected
    FROM csv_fields LEFT JOIN expected USING (wave)
    WHERE record_no = 0
)
SELECT file_id, wave,
       CASE WHEN wave IS NULL THEN 'no_header' WHEN fields IS NULL THEN 'bad_header'
            WHEN texts IS NULL THEN 'unknown_wave' WHEN len(missing) > 0 THEN 'missing_columns'
            ELSE 'accepted' END AS status,
       n_records,
       CASE WHEN status IN ('missing_columns', 'accepted') THEN missing END AS missing_fields,
       CASE WHEN status IN ('missing_columns', 'accepted') THEN unexpected END AS unexpected_headers
FROM (SELECT file_id, count(*) FILTER (record_no > 0) AS n_records FROM survey_csv GROUP BY file_id)
LEFT JOIN compared USING (file_id)
