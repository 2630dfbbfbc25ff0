-- uses: judged_records
SELECT *
FROM (
    SELECT file_id, record_no, wave, field_name, nullif(fields[list_position(header, header_text)], '') AS answer
    FROM judged_records JOIN wave_headers USING (wave)
    WHERE reason IS NULL
)
PIVOT (max(answer) FOR field_name IN (
    'submitted', 'age', 'gender', 'city', 'job_title', 'experience_years', 'seniority', 'work_language',
    'company_size', 'company_type', 'base_salary', 'bonus', 'stocks', 'prev_base_salary', 'prev_bonus',
    'prev_stocks', 'vacation_days', 'technology'))
