-- uses: answers
SELECT wave, response_id, coalesce(COLUMNS('^(city|job_title|work_language|company_size|technology)$'), 'None')
FROM answers
