-- uses: cohort_rows
WITH compared AS (
    SELECT wave, is_male, total_comp,
           CASE WHEN is_male = 0 AND city IS NOT NULL
                THEN avg(total_comp) FILTER (is_male = 1) OVER (PARTITION BY wave, city, seniority) END AS peer_pay
    FROM cohort_rows
)
SELECT wave, count(*) FILTER (is_male = 0) AS n_women, count(*) FILTER (is_male = 1) AS n_men,
       avg(total_comp) FILTER (is_male = 0) / nullif(avg(total_comp) FILTER (is_male = 1), 0) AS raw_ratio,
       count(peer_pay) AS n_matched,
       sum(total_comp) FILTER (peer_pay IS NOT NULL) / nullif(sum(peer_pay), 0) AS peer_ratio
FROM compared
GROUP BY wave
