-- uses: split_rows
SELECT wave, response_id, split, age::DOUBLE AS age, experience_years::DOUBLE AS experience_years,
       coalesce(days, quantile_disc(days, 0.5) FILTER (split = 'train') OVER ())::DOUBLE AS vacation_days,
       coalesce(pay, quantile_disc(pay, 0.5) FILTER (split = 'train') OVER ()) AS prev_total_comp,
       days IS NULL AS vacation_missing, pay IS NULL AS prev_total_missing
FROM (SELECT * RENAME (vacation_days AS days, prev_total_comp AS pay) FROM split_rows)
