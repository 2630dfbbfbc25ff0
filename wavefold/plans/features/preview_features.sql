-- uses: pay_features
SELECT row_number() OVER (ORDER BY wave, response_id)::INTEGER AS row_no, wave, response_id, features, scaled_features
FROM pay_features
QUALIFY row_no <= 20
