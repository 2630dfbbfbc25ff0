SELECT response_id, timestamp_text AS submitted, age, gender, city, job_position AS job_title,
       years_of_experience AS experience_years, your_level AS seniority, work_language, company_size, company_type,
       current_salary AS base_salary, salary_one_year_ago AS prev_base_salary, 2018 AS wave, NULL::DOUBLE AS bonus,
       NULL::DOUBLE AS stocks, NULL::DOUBLE AS prev_bonus, NULL::DOUBLE AS prev_stocks,
       NULL::DOUBLE AS vacation_days, NULL::VARCHAR AS technology
FROM survey_2018
