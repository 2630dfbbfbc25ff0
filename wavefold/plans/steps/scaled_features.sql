-- uses: pay_features
SELECT wave, response_id, scaled_features FROM pay_features
