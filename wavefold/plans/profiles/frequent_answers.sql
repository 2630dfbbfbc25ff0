-- uses: harmonize_waves
SELECT column_name, answer, sum(count(*)) OVER (PARTITION BY column_name)::BIGINT AS n_values, count(*) AS n_estimate
FROM harmonize_waves UNPIVOT (answer FOR column_name IN (city, job_title, technology))
GROUP BY column_name, answer
QUALIFY n_estimate * 100 >= n_values
