SELECT saved_on, count(*) AS n_versions, count(*) FILTER (salary IS NULL) AS n_missing,
       count(*) FILTER (salary >= 500000) AS n_outliers, avg(salary) FILTER (salary <= 500000) AS mean_salary
FROM (
    SELECT DISTINCT delivery_id, (saved_at AT TIME ZONE 'UTC')::DATE AS saved_on,
           CASE WHEN isfinite(yearly_salary_eur) THEN yearly_salary_eur END AS salary
    FROM response_feed
)
GROUP BY saved_on
