-- uses: answers, typed_answers
WITH checked AS (
    SELECT wave, unnest([
        {field_name: 'submitted', raw_text: left(raw.submitted, 10), failed: submitted_on IS NULL},
        {field_name: 'bonus', raw_text: raw.bonus, failed: typed.bonus IS NULL},
        {field_name: 'prev_bonus', raw_text: raw.prev_bonus, failed: typed.prev_bonus IS NULL},
        {field_name: 'experience_years', raw_text: raw.experience_years,
         failed: TRY_CAST(trunc(typed.experience_years) AS INTEGER) IS NULL},
        {field_name: 'vacation_days', raw_text: raw.vacation_days,
         failed: TRY_CAST(trunc(typed.vacation_days) AS INTEGER) IS NULL}
    ], recursive := true)
    FROM answers AS raw JOIN typed_answers AS typed USING (wave, response_id)
)
SELECT wave, field_name, raw_text, count(*) AS n_rows
FROM checked
WHERE failed AND raw_text IS NOT NULL AND (wave = 2020 OR field_name = 'submitted')
GROUP BY ALL
