-- The usable responses, recoded.
-- uses: harmonize_waves
SELECT * RENAME (gender AS is_male)
FROM (
    SELECT * REPLACE (
        coalesce(nullif(age, 0), 31) AS age,
        gender IN ('Male', 'M') AS gender,
        CASE company_size WHEN '11-50' THEN '10-50' WHEN '50-100' THEN '51-100' WHEN '100-1000' THEN '101-1000'
                          ELSE company_size END AS company_size)
    FROM harmonize_waves AS response
    WHERE response.gender IN ('Male', 'M', 'Female', 'F')
      AND base_salary <= 500000 AND total_comp <= 500000 AND experience_years <= 50
)
