-- uses: harmonize_waves
SELECT wave, age, count(*) AS n_rows FROM harmonize_waves WHERE age < 18 GROUP BY ALL
