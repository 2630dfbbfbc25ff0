-- uses: answers
SELECT wave, response_id, submitted, left(submitted, 10) AS date_text FROM answers
