-- Every response's answers under their shared names. Numbers are carried as text, which loses nothing.
SELECT 2018 AS wave, response_id, timestamp_text AS submitted, age::VARCHAR AS age, gender, city,
       job_position AS job_title, years_of_experience::VARCHAR AS experience_years, your_level AS seniority,
       work_language, company_size, company_type, current_salary::VARCHAR AS base_salary,
       salary_one_year_ago::VARCHAR AS prev_base_salary
FROM survey_2018
UNION ALL BY NAME
SELECT 2019 AS wave, response_id, zeitstempel AS submitted, age::VARCHAR AS age, gender, city,
       position_without_seniority AS job_title, years_of_experience::VARCHAR AS experience_years,
       seniority_level AS seniority, work_language, company_size, company_type,
       yearly_salary::VARCHAR AS base_salary, yearly_bonus::VARCHAR AS bonus, yearly_stocks::VARCHAR AS stocks,
       prev_yearly_salary::VARCHAR AS prev_base_salary, prev_yearly_bonus::VARCHAR AS prev_bonus,
       prev_yearly_stocks::VARCHAR AS prev_stocks, vacation_days::VARCHAR AS vacation_days, technology
FROM survey_2019
UNION ALL BY NAME
SELECT 2020 AS wave, response_id, timestamp_text AS submitted, age::VARCHAR AS age, gender, city,
       job_position AS job_title, total_years_of_experience AS experience_years, seniority_level AS seniority,
       work_language, company_size, company_type, yearly_salary_eur::VARCHAR AS base_salary,
       bonus_and_stocks AS bonus, prev_annual_salary::VARCHAR AS prev_base_salary,
       prev_bonus_and_stocks AS prev_bonus, vacation_days, technology
FROM survey_2020
