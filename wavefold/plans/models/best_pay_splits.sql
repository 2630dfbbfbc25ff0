-- uses: split_rows
WITH cuts AS (
    SELECT DISTINCT feature, threshold, count(*) OVER below AS n_left, count(*) OVER above AS n_right,
           avg(total_comp) OVER below AS mean_left, avg(total_comp) OVER above AS mean_right
    FROM split_rows UNPIVOT (threshold FOR feature IN (age, experience_years, is_male, prev_base_salary, vacation_days))
    WHERE split = 'train'
    WINDOW below AS (PARTITION BY feature ORDER BY threshold),
           above AS (PARTITION BY feature ORDER BY threshold GROUPS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
), best AS (
    SELECT *, n_left * n_right / (n_left + n_right) * (mean_left - mean_right) ** 2 AS gain
    FROM cuts
    WHERE n_right > 0
    QUALIFY gain >= max(gain) OVER (PARTITION BY feature) * (1 - 1e-9)
)
SELECT * FROM best QUALIFY row_number() OVER (PARTITION BY feature ORDER BY threshold) = 1
