-- uses: cohort_rows
SELECT wave, seniority,
       count(*) FILTER (base_salary > prev_base_salary) AS n_raised,
       count(*) FILTER (base_salary = prev_base_salary) AS n_same,
       count(*) FILTER (base_salary < prev_base_salary) AS n_cut,
       quantile_disc(base_salary / prev_base_salary, 0.5) AS median_ratio
FROM cohort_rows
WHERE base_salary > 0 AND prev_base_salary > 0
GROUP BY ALL
