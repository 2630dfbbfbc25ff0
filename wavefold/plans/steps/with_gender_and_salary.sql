-- uses: answers
SELECT wave, response_id, gender, base_salary::DOUBLE AS base_salary
FROM answers
WHERE gender IS NOT NULL AND NOT isnan(base_salary::DOUBLE)
