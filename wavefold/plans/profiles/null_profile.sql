-- uses: harmonize_waves, cohort_rows
WITH cells AS (
    SELECT 'harmonized' AS stage, *
    FROM (SELECT wave, COLUMNS(* EXCLUDE (wave, response_id)) IS NULL FROM harmonize_waves)
    UNPIVOT (missing FOR column_name IN (COLUMNS(* EXCLUDE (wave))))
    UNION ALL
    SELECT 'cohort', *
    FROM (SELECT wave, COLUMNS(* EXCLUDE (wave, response_id, high_pay)) IS NULL FROM cohort_rows)
    UNPIVOT (missing FOR column_name IN (COLUMNS(* EXCLUDE (wave))))
)
SELECT stage, wave, column_name, count(*) AS n_rows, count(*) FILTER (missing) AS n_null FROM cells GROUP BY ALL
