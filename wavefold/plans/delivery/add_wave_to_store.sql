-- uses: cleaned_rows
SELECT wave, submitted_on, count(*) AS n_rows, avg(total_comp) AS mean_total FROM cleaned_rows GROUP BY ALL
