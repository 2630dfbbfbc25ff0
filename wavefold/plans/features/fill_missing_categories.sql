-- uses: model_cohort
SELECT wave, response_id,
       coalesce(COLUMNS('^(city|job_title|work_language|company_size|technology|technology_group)$'), 'None'),
       (6 - list_count([city, job_title, work_language, company_size, technology, technology_group]))::INTEGER
           AS n_filled
FROM model_cohort
