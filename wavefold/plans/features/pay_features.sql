-- uses: pay_vectors AS vectors, scaled_vectors
SELECT wave, response_id, split, total_comp, high_pay, features, scaled_features FROM scaled_vectors
