-- uses: feed_answers AS answers, cohort_rows
WITH newest AS (
    SELECT delivery_id FROM answers
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY saved_at DESC, delivery_id DESC) = 1
)
SELECT seniority, count(*) AS n_rows, count(*) FILTER (high_pay = 1) AS n_high, avg(total_comp) AS mean_total
FROM cohort_rows JOIN newest USING (delivery_id)
GROUP BY seniority
