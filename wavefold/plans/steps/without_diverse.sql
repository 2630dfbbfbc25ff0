-- uses: answers
SELECT wave, response_id, gender FROM answers WHERE gender <> 'Diverse'
