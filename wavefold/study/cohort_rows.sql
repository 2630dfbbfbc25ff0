-- The responses that are modelled, with their labels.
-- uses: cleaned_rows
SELECT *, (total_comp >= 70000)::DOUBLE AS high_pay
FROM (
    SELECT * REPLACE (
        is_male::DOUBLE AS is_male,
        CASE company_type WHEN 'Agency' THEN 'Consulting / Agency' WHEN 'Outsource' THEN 'Bodyshop / Outsource'
                          ELSE company_type END AS company_type)
    FROM cleaned_rows
)
WHERE company_type IN ('Bank', 'Bodyshop / Outsource', 'Consulting / Agency', 'Product', 'Startup', 'University')
  AND seniority IN ('Junior', 'Middle', 'Senior', 'Lead', 'Principal', 'Head')
