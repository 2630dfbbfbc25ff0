-- uses: cohort_rows
SELECT city, n_rows,
       CASE WHEN n_years < 2 THEN NULL WHEN abs(slope) < 1e-6 THEN 0 ELSE slope END AS slope,
       CASE WHEN n_years < 2 THEN NULL WHEN abs(intercept) < 1e-6 THEN 0 ELSE intercept END AS intercept
FROM (
    SELECT city, count(*) AS n_rows, count(DISTINCT experience_years) AS n_years,
           regr_slope(total_comp, experience_years) AS slope, regr_intercept(total_comp, experience_years) AS intercept
    FROM cohort_rows WHERE city IS NOT NULL GROUP BY city
)
