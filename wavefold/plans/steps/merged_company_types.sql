-- uses: answers
SELECT wave, response_id, company_type,
       CASE company_type WHEN 'Agency' THEN 'Consulting / Agency' WHEN 'Outsource' THEN 'Bodyshop / Outsource'
                         ELSE company_type END AS merged_type
FROM answers
