-- uses: split_rows
SELECT wave, response_id, split, total_comp, age::DOUBLE AS age, experience_years::DOUBLE AS experience_years,
       coalesce(vacation_days, avg(vacation_days) FILTER (split = 'train') OVER ()) AS vacation_days,
       coalesce(prev_total_comp, avg(prev_total_comp) FILTER (split = 'train') OVER ()) AS prev_total_comp
FROM split_rows
