-- uses: harmonize_waves, cleaned_rows
SELECT wave, response_id,
       list_filter([
           CASE WHEN gender IS NULL THEN 'gender_missing' END,
           CASE WHEN gender NOT IN ('Male', 'M', 'Female', 'F') THEN 'gender_other' END,
           CASE WHEN base_salary IS NULL THEN 'base_missing' END,
           CASE WHEN base_salary > 500000 THEN 'base_too_high' END,
           CASE WHEN total_comp > 500000 THEN 'total_too_high' END,
           CASE WHEN experience_years IS NULL THEN 'experience_missing' END,
           CASE WHEN experience_years > 50 THEN 'experience_too_high' END
       ], lambda reason: reason IS NOT NULL) AS reasons
FROM harmonize_waves ANTI JOIN cleaned_rows USING (wave, response_id)
