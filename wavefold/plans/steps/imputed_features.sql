-- uses: imputed_vectors AS vectors, scaled_vectors
SELECT wave, response_id, split, features, scaled_features FROM scaled_vectors
