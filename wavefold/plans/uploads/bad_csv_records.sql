-- uses: judged_records
SELECT file_id, record_no, reason, csv_text FROM judged_records WHERE reason IS NOT NULL
