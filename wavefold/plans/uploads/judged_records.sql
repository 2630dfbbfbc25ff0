-- Every data record with its file's wave and header, and the reason to set it aside, if any.
-- uses: csv_fields, check_csv_headers
SELECT record.file_id, record.record_no, file.wave, record.csv_text, record.fields, head.fields AS header,
       CASE WHEN status <> 'accepted' THEN 'file_refused'
            WHEN record.fields IS NULL THEN 'bad_quoting'
            WHEN len(record.fields) < len(head.fields) THEN 'too_few_fields'
            WHEN len(record.fields) > len(head.fields) THEN 'too_many_fields' END AS reason
FROM csv_fields AS record
JOIN check_csv_headers AS file USING (file_id)
LEFT JOIN csv_fields AS head ON head.file_id = record.file_id AND head.record_no = 0
WHERE record.record_no > 0
