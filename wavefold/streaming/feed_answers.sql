-- Each version in the feed once, with its answers under their shared names.
SELECT DISTINCT 2020 AS wave, delivery_id, response_id, saved_at AT TIME ZONE 'UTC' AS saved_at,
       timestamp_text AS submitted, age::VARCHAR AS age, gender, city, job_position AS job_title,
       total_years_of_experience AS experience_years, seniority_level AS seniority, work_language, company_size,
       company_type, yearly_salary_eur::VARCHAR AS base_salary, bonus_and_stocks AS bonus, NULL::VARCHAR AS stocks,
       prev_annual_salary::VARCHAR AS prev_base_salary, prev_bonus_and_stocks AS prev_bonus,
       NULL::VARCHAR AS prev_stocks, vacation_days, technology
FROM response_feed
