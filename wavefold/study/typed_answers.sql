-- The answers with finite doubles for numbers, and with the day of submission.
-- uses: answers
WITH parsed AS (
    SELECT * EXCLUDE (age, experience_years, vacation_days, base_salary, bonus, stocks,
                      prev_base_salary, prev_bonus, prev_stocks),
           list_transform(
               [age, experience_years, vacation_days, base_salary, bonus, stocks,
                prev_base_salary, prev_bonus, prev_stocks],
               lambda text: CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                                  AND isfinite(TRY_CAST(text AS DOUBLE)) THEN TRY_CAST(text AS DOUBLE) END
           ) AS numbers,
           replace(left(submitted, 10), '/', '.') AS day_text
    FROM answers
)
SELECT * EXCLUDE (numbers, day_text),
       numbers[1] AS age, numbers[2] AS experience_years, numbers[3] AS vacation_days,
       numbers[4] AS base_salary, numbers[5] AS bonus, numbers[6] AS stocks,
       numbers[7] AS prev_base_salary, numbers[8] AS prev_bonus, numbers[9] AS prev_stocks,
       CASE WHEN regexp_full_match(day_text, '[0-9]{2}[.][0-9]{2}[.][0-9]{4}') AND NOT ends_with(day_text, '0000')
            THEN try_strptime(day_text, '%d.%m.%Y')::DATE END AS submitted_on
FROM parsed
