-- uses: answers
SELECT wave, count(*) FILTER (isnan(base_salary::DOUBLE)) AS n_nan
FROM answers
WHERE gender IN ('Male', 'M', 'Female', 'F')
GROUP BY wave
