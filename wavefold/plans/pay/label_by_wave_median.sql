-- uses: cohort_rows
SELECT *, (total_comp >= median_pay)::DOUBLE AS high_pay
FROM (
    SELECT wave, response_id, total_comp, quantile_disc(total_comp, 0.5) OVER (PARTITION BY wave) AS median_pay
    FROM cohort_rows
)
