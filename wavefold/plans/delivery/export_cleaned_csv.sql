-- The cleaned table as it comes back from CSV, where an empty text is a null.
-- uses: clean_survey
SELECT * REPLACE (
    nullif(city, '') AS city, nullif(job_title, '') AS job_title, nullif(seniority, '') AS seniority,
    nullif(work_language, '') AS work_language, nullif(company_size, '') AS company_size,
    nullif(company_type, '') AS company_type, nullif(technology, '') AS technology,
    nullif(technology_group, '') AS technology_group)
FROM clean_survey
