-- uses: cleaned_rows
SELECT *, n_rows / sum(n_rows) OVER whole_wave AS share,
       sum(n_rows) OVER (whole_wave ORDER BY band_start) / sum(n_rows) OVER whole_wave AS cumulative_share
FROM (SELECT wave, floor(total_comp / 10000) * 10000 AS band_start, count(*) AS n_rows FROM cleaned_rows GROUP BY ALL)
WINDOW whole_wave AS (PARTITION BY wave)
