WITH cells AS (
    SELECT 2018 AS wave, column_name, number
    FROM survey_2018
    UNPIVOT INCLUDE NULLS (number FOR column_name IN (years_of_experience, current_salary, salary_one_year_ago))
    UNION ALL
    SELECT 2019, column_name, number
    FROM survey_2019
    UNPIVOT INCLUDE NULLS (number FOR column_name IN (
        age, years_of_experience, yearly_salary, yearly_bonus, yearly_stocks, prev_yearly_salary,
        prev_yearly_bonus, prev_yearly_stocks, vacation_days))
    UNION ALL
    SELECT 2020, column_name, number
    FROM survey_2020 UNPIVOT INCLUDE NULLS (number FOR column_name IN (yearly_salary_eur, prev_annual_salary))
), stored AS (
    SELECT right(table_name, 4)::INTEGER AS wave, column_name
    FROM information_schema.columns
    WHERE table_name IN ('survey_2018', 'survey_2019', 'survey_2020') AND data_type = 'DOUBLE'
)
SELECT wave, column_name,
       count(cells.wave) FILTER (number IS NULL) AS n_null,
       count(*) FILTER (isnan(number)) AS n_nan,
       count(*) FILTER (number = 0) AS n_zero,
       count(*) FILTER (number <> 0 AND NOT isnan(number)) AS n_other
FROM stored LEFT JOIN cells USING (wave, column_name)
GROUP BY ALL
