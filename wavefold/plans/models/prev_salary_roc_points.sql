-- uses: cohort_rows
WITH scores AS (
    SELECT prev_base_salary AS threshold, sum(high_pay) AS positives, sum(1 - high_pay) AS negatives
    FROM cohort_rows WHERE prev_base_salary IS NOT NULL GROUP BY threshold
)
SELECT threshold,
       sum(positives) OVER falling::BIGINT AS true_positives,
       sum(negatives) OVER falling::BIGINT AS false_positives,
       true_positives / nullif(sum(positives) OVER (), 0) AS tpr,
       false_positives / nullif(sum(negatives) OVER (), 0) AS fpr
FROM scores
WINDOW falling AS (ORDER BY threshold DESC)
