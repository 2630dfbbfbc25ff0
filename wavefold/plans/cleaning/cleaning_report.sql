-- uses: harmonize_waves
WITH outcomes AS (
    SELECT wave,
           CASE WHEN (gender IN ('Male', 'M', 'Female', 'F')) IS NOT TRUE THEN 1
                WHEN base_salary IS NULL THEN 2
                WHEN base_salary > 500000 THEN 3
                WHEN total_comp > 500000 THEN 4
                WHEN (experience_years <= 50) IS NOT TRUE THEN 5
                WHEN (company_type IN ('Bank', 'Bodyshop / Outsource', 'Outsource', 'Consulting / Agency', 'Agency',
                                       'Product', 'Startup', 'University')) IS NOT TRUE THEN 6
                WHEN (seniority IN ('Junior', 'Middle', 'Senior', 'Lead', 'Principal', 'Head')) IS NOT TRUE THEN 7
                ELSE 8 END AS failed_at
    FROM harmonize_waves
), steps AS (
    SELECT unnest([2018, 2019, 2020]) AS wave, *
    FROM (VALUES (1, 'gender'), (2, 'base_present'), (3, 'base_bound'), (4, 'total_bound'), (5, 'experience'),
                 (6, 'company_type'), (7, 'seniority')) AS listed(step_no, step)
)
SELECT wave, step_no, step,
       count(*) FILTER (failed_at >= step_no) AS rows_in,
       count(*) FILTER (failed_at = step_no) AS rows_dropped,
       count(*) FILTER (failed_at > step_no) AS rows_left
FROM steps LEFT JOIN outcomes USING (wave)
GROUP BY wave, step_no, step
