-- uses: typed_answers
SELECT COLUMNS('^(wave|response_id|file_id|record_no|delivery_id|saved_at)$'), submitted_on,
       TRY_CAST(trunc(age) AS INTEGER) AS age, gender, city, job_title,
       TRY_CAST(trunc(experience_years) AS INTEGER) AS experience_years,
       seniority, work_language, company_size, company_type, base_salary, prev_base_salary,
       base_salary + (coalesce(bonus, 0) + coalesce(stocks, 0)) AS total_comp,
       CASE WHEN wave <> 2018
            THEN prev_base_salary + (coalesce(prev_bonus, 0) + coalesce(prev_stocks, 0)) END AS prev_total_comp,
       TRY_CAST(trunc(vacation_days) AS INTEGER) AS vacation_days, technology
FROM typed_answers
