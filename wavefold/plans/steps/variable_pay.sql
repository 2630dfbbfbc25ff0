-- uses: typed_answers
SELECT wave, response_id, coalesce(bonus, 0) + coalesce(stocks, 0) AS variable_pay,
       coalesce(prev_bonus, 0) + coalesce(prev_stocks, 0) AS prev_variable_pay
FROM typed_answers
WHERE wave = 2019
