-- uses: split_rows
WITH predicted AS (
    SELECT split, total_comp,
           coalesce(avg(training_pay) OVER (PARTITION BY seniority), avg(training_pay) OVER ()) AS seniority_mean,
           coalesce(CASE WHEN city IS NOT NULL THEN avg(training_pay) OVER (PARTITION BY city, seniority) END,
                    seniority_mean) AS peer_mean
    FROM (SELECT *, CASE WHEN split = 'train' THEN total_comp END AS training_pay FROM split_rows)
)
SELECT baseline, split, count(*) AS n_rows, sqrt(avg((total_comp - prediction) ** 2)) AS rmse,
       1 - avg((total_comp - prediction) ** 2) / nullif(var_pop(total_comp), 0) AS r2
FROM predicted UNPIVOT (prediction FOR baseline IN (seniority_mean, peer_mean))
GROUP BY baseline, split
