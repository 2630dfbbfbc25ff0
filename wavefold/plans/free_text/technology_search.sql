-- uses: clean_survey
SELECT column_name, search_text, answer, count(*) AS n_rows
FROM (
    SELECT column_name, answer, unnest(['Py', 'py', 'script', 'Script', 'C', 'C++']) AS search_text
    FROM clean_survey UNPIVOT (answer FOR column_name IN (technology, technology_group))
)
WHERE contains(answer, search_text)
GROUP BY ALL
