-- uses: split_rows
SELECT wave, split, count(*) AS n_rows FROM split_rows GROUP BY ALL
