-- uses: cohort_rows
SELECT seniority, count(*) AS n_rows FROM cohort_rows GROUP BY ALL
