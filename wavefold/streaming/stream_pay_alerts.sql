-- uses: cleaned_rows
WITH cities AS (
    SELECT city, avg(base_salary) AS city_mean, stddev_samp(base_salary) AS city_std_dev
    FROM cleaned_rows WHERE wave = 2020 GROUP BY city HAVING count(*) >= 10
)
SELECT DISTINCT delivery_id, response_id, city, yearly_salary_eur AS base_salary, city_mean, city_std_dev
FROM response_feed JOIN cities USING (city)
WHERE isfinite(yearly_salary_eur) AND abs(yearly_salary_eur - city_mean) > 3 * city_std_dev
