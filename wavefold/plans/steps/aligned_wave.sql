SELECT response_id, timestamp_text AS submitted, age, gender, city, job_position AS job_title,
       total_years_of_experience AS experience_years, seniority_level AS seniority, work_language, company_size,
       company_type, yearly_salary_eur AS base_salary, bonus_and_stocks AS bonus,
       prev_annual_salary AS prev_base_salary, prev_bonus_and_stocks AS prev_bonus, vacation_days, technology,
       2020 AS wave
FROM survey_2020
