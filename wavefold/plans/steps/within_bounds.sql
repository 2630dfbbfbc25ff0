-- uses: harmonize_waves
SELECT wave, response_id, base_salary, total_comp, experience_years
FROM harmonize_waves
WHERE base_salary <= 500000 AND total_comp <= 500000 AND experience_years <= 50
