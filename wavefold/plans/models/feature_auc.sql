-- The rank-sum form of the AUC, with tied scores sharing their mean rank.
-- uses: cohort_rows
WITH points AS (
    SELECT label_name, score_name, label, score
    FROM (SELECT * FROM cohort_rows UNPIVOT (label FOR label_name IN (high_pay, is_male)))
    UNPIVOT (score FOR score_name IN (age, experience_years, prev_base_salary, vacation_days))
), ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
    FROM points
    WINDOW rising AS (PARTITION BY label_name, score_name ORDER BY score)
), wanted AS (
    SELECT label_name, unnest(['age', 'experience_years', 'prev_base_salary', 'vacation_days']) AS score_name
    FROM (VALUES ('high_pay'), ('is_male')) AS labels(label_name)
)
SELECT label_name, score_name, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
       (sum(mean_rank * label) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM wanted LEFT JOIN ranked USING (label_name, score_name)
GROUP BY label_name, score_name
