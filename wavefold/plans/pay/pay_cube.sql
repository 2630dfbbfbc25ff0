-- uses: cleaned_rows
SELECT grouping(wave, city, seniority)::INTEGER AS rolled_up, wave, city, seniority, count(*) AS n_rows,
       count(*) FILTER (total_comp >= 70000) AS n_high, avg(base_salary) AS mean_base, avg(total_comp) AS mean_total
FROM cleaned_rows
GROUP BY CUBE (wave, city, seniority)
HAVING count(*) > 0
