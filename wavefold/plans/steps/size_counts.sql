-- uses: answers
SELECT wave, company_size, count(*) AS n_rows FROM answers GROUP BY ALL
