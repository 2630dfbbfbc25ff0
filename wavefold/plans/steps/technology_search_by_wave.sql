-- uses: answers
SELECT wave, search_text, technology, count(*) AS n_rows
FROM (SELECT wave, technology, unnest(['Py', 'py', 'script', 'Script', 'C', 'C++']) AS search_text FROM answers)
WHERE contains(technology, search_text)
GROUP BY ALL
