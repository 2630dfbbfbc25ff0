-- uses: cleaned_rows
WITH sides AS (
    SELECT * REPLACE (wave + 1 AS wave), true AS earlier FROM cleaned_rows WHERE wave < 2020
    UNION ALL
    SELECT *, false FROM cleaned_rows WHERE wave > 2018
), sizes AS (
    SELECT wave, count(*) FILTER (earlier) AS n_earlier, count(*) FILTER (NOT earlier) AS n_later
    FROM (VALUES (2019), (2020)) AS waves(wave) LEFT JOIN sides USING (wave)
    GROUP BY wave
), signed AS (
    SELECT *, CASE WHEN earlier THEN 1 / n_earlier ELSE -1 / n_later END AS share
    FROM sides JOIN sizes USING (wave)
    WHERE n_earlier > 0 AND n_later > 0
), label_gaps AS (
    SELECT wave, column_name, sum(share) AS gap
    FROM signed
    UNPIVOT INCLUDE NULLS (label FOR column_name IN (city, job_title, seniority, company_size, company_type))
    GROUP BY wave, column_name, label
), number_gaps AS (
    SELECT wave, column_name, sum(share) OVER (PARTITION BY wave, column_name ORDER BY number) AS gap
    FROM signed UNPIVOT (number FOR column_name IN (age, experience_years, total_comp))
), distances AS (
    SELECT wave, column_name, sum(abs(gap)) / 2 AS distance FROM label_gaps GROUP BY ALL
    UNION ALL
    SELECT wave, column_name, max(abs(gap)) FROM number_gaps GROUP BY ALL
), wanted AS (
    SELECT *, unnest(['city', 'job_title', 'seniority', 'company_size', 'company_type',
                      'age', 'experience_years', 'total_comp']) AS column_name
    FROM sizes
)
SELECT wave, column_name, n_earlier, n_later, distance FROM wanted LEFT JOIN distances USING (wave, column_name)
