-- uses: gender_vectors AS vectors, scaled_vectors
SELECT wave, response_id, split, is_male, features, scaled_features FROM scaled_vectors
