SELECT response_id, zeitstempel, age, gender, city, position_without_seniority, years_of_experience, seniority_level,
       work_language, company_size, company_type, yearly_salary, yearly_bonus, yearly_stocks, prev_yearly_salary,
       prev_yearly_bonus, prev_yearly_stocks, vacation_days, technology
FROM survey_2019
