-- uses: cleaned_rows
SELECT wave, column_name, count(number) AS n_values, avg(number) AS mean_value, stddev_samp(number) AS std_dev,
       min(number) AS min_value, max(number) AS max_value
FROM cleaned_rows
UNPIVOT INCLUDE NULLS (number FOR column_name IN (
    age, experience_years, vacation_days, base_salary, prev_base_salary, total_comp, prev_total_comp))
GROUP BY ALL
