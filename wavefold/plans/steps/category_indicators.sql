-- uses: indicator_rows
SELECT wave, response_id, level_block AS seniority, size_block AS company_size, type_block AS company_type
FROM indicator_rows
