-- uses: harmonize_waves
SELECT wave, response_id, coalesce(nullif(age, 0), 31) AS age, experience_years FROM harmonize_waves
