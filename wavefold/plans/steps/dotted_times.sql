-- uses: answers
SELECT wave, response_id, submitted, replace(submitted, '/', '.') AS dotted FROM answers
