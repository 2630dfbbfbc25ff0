-- uses: answers, typed_answers
SELECT wave, response_id, raw.bonus, raw.prev_bonus, typed.bonus AS bonus_amount, typed.prev_bonus AS prev_bonus_amount
FROM answers AS raw JOIN typed_answers AS typed USING (wave, response_id)
WHERE wave = 2020
