-- uses: pay_vectors
SELECT wave, response_id, features FROM pay_vectors
