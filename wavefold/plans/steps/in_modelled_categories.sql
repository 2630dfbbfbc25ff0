-- uses: answers
SELECT wave, response_id, company_type, seniority
FROM answers
WHERE company_type IN ('Bank', 'Bodyshop / Outsource', 'Consulting / Agency', 'Product', 'Startup', 'University')
  AND seniority IN ('Junior', 'Middle', 'Senior', 'Lead', 'Principal', 'Head')
