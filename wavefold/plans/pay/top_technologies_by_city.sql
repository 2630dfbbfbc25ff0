-- uses: clean_survey
SELECT wave, city, row_number() OVER (town ORDER BY count(*) DESC, technology_group)::INTEGER AS place,
       technology_group, count(*) AS n_rows, count(*) / sum(count(*)) OVER town AS share, avg(total_comp) AS mean_total
FROM clean_survey
WHERE city IS NOT NULL AND technology_group IS NOT NULL
GROUP BY wave, city, technology_group
WINDOW town AS (PARTITION BY wave, city)
QUALIFY place <= 3
