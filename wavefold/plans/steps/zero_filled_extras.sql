-- uses: typed_answers
SELECT wave, response_id, coalesce(bonus, 0) AS bonus, coalesce(stocks, 0) AS stocks,
       coalesce(prev_bonus, 0) AS prev_bonus, coalesce(prev_stocks, 0) AS prev_stocks
FROM typed_answers
WHERE wave IN (2019, 2020)
