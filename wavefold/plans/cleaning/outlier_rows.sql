-- uses: harmonize_waves
WITH checked AS (SELECT * FROM harmonize_waves WHERE gender IN ('Male', 'M', 'Female', 'F'))
SELECT wave, response_id, 'base_salary' AS column_name, base_salary AS amount, 500000::DOUBLE AS upper_bound
FROM checked WHERE base_salary >= 500000
UNION ALL
SELECT wave, response_id, 'total_comp', total_comp, 500000
FROM checked WHERE base_salary <= 500000 AND total_comp >= 500000
UNION ALL
SELECT wave, response_id, 'experience_years', experience_years, 50
FROM checked WHERE base_salary <= 500000 AND total_comp <= 500000 AND experience_years >= 50
