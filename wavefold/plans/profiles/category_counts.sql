-- uses: harmonize_waves, cleaned_rows, cohort_rows
WITH staged AS (
    SELECT 'harmonized' AS stage, gender, company_size, company_type, seniority, technology FROM harmonize_waves
    UNION ALL
    SELECT 'cleaned', is_male::VARCHAR, company_size, company_type, seniority, technology FROM cleaned_rows
    UNION ALL
    SELECT 'cohort', (is_male = 1)::VARCHAR, company_size, company_type, seniority, technology FROM cohort_rows
)
SELECT stage, column_name, answer, count(*) AS n_rows
FROM staged
UNPIVOT INCLUDE NULLS (answer FOR column_name IN (gender, company_size, company_type, seniority, technology))
GROUP BY ALL
