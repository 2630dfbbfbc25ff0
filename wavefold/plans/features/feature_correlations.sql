-- uses: cohort_rows
WITH cells AS (
    SELECT wave, response_id, name, number
    FROM cohort_rows
    UNPIVOT (number FOR name IN (age, experience_years, is_male, prev_total_comp, total_comp, vacation_days))
), points AS (
    SELECT a.name AS column_a, b.name AS column_b, a.number AS x, b.number AS y
    FROM cells AS a JOIN cells AS b USING (wave, response_id)
), names AS (
    SELECT unnest(['age', 'experience_years', 'is_male', 'prev_total_comp', 'total_comp', 'vacation_days']) AS name
)
SELECT column_a, column_b, count(x) AS n_rows,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS correlation
FROM (SELECT a.name AS column_a, b.name AS column_b FROM names AS a JOIN names AS b ON a.name < b.name)
LEFT JOIN points USING (column_a, column_b)
GROUP BY column_a, column_b
