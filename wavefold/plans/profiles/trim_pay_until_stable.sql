-- uses: harmonize_waves
WITH RECURSIVE trimmed AS (
    SELECT wave, count(*) AS n_start, 0 AS n_rounds, list(base_salary) AS kept
    FROM harmonize_waves WHERE base_salary IS NOT NULL GROUP BY wave
    UNION ALL
    SELECT wave, n_start, n_rounds + 1, remaining
    FROM (
        SELECT *, list_filter(kept, lambda salary: abs(salary - mean) <= 3 * deviation) AS remaining
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS deviation FROM trimmed WHERE len(kept) > 1)
    )
    WHERE len(remaining) < len(kept)
)
SELECT wave, n_start, len(kept) AS n_kept, n_rounds, list_avg(kept) AS mean_salary,
       list_stddev_samp(kept) AS std_dev, list_min(kept) AS min_salary, list_max(kept) AS max_salary
FROM trimmed
QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY wave)
