-- uses: typed_answers
SELECT wave, response_id, age, experience_years, vacation_days,
       TRY_CAST(trunc(age) AS INTEGER) AS whole_age,
       TRY_CAST(trunc(experience_years) AS INTEGER) AS whole_experience_years,
       TRY_CAST(trunc(vacation_days) AS INTEGER) AS whole_vacation_days
FROM typed_answers
