-- The unscaled vectors of the pay models.
-- uses: indicator_rows
SELECT *, indicators || [is_male, age, experience_years] AS features FROM indicator_rows
