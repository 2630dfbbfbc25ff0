-- uses: answers
SELECT wave, response_id, technology AS programming_language FROM answers
