-- uses: harmonize_waves, cleaned_rows
WITH staged AS (
    SELECT 'harmonized' AS stage, age, experience_years, base_salary, total_comp FROM harmonize_waves
    UNION ALL
    SELECT 'cleaned', age, experience_years, base_salary, total_comp FROM cleaned_rows
), cells AS (
    SELECT * FROM staged UNPIVOT (number FOR column_name IN (age, experience_years, base_salary, total_comp))
), wanted AS (
    SELECT stage, unnest(['age', 'experience_years', 'base_salary', 'total_comp']) AS column_name
    FROM (VALUES ('harmonized'), ('cleaned')) AS stages(stage)
)
SELECT stage, column_name, count(number) AS n_values, avg(number) AS mean_value, stddev_samp(number) AS std_dev,
       min(number) AS min_value, max(number) AS max_value
FROM wanted LEFT JOIN cells USING (stage, column_name)
GROUP BY ALL
