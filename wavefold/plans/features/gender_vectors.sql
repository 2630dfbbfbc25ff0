-- The unscaled vectors of the gender classifier.
-- uses: indicator_rows
SELECT *, indicators || [age, experience_years, total_comp] AS features FROM indicator_rows
