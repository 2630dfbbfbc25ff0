-- uses: typed_answers
SELECT wave, response_id, submitted, submitted_on FROM typed_answers
