-- The pay models' unscaled vectors, with vacation days and last year's pay added and imputed.
-- uses: pay_vectors, impute_mean
SELECT wave, response_id, imputed.split, features || [imputed.vacation_days, imputed.prev_total_comp] AS features
FROM pay_vectors JOIN impute_mean AS imputed USING (wave, response_id)
