-- uses: answers
SELECT wave, response_id, submitted, gender, city, job_title, seniority, work_language, company_size, company_type
FROM answers
