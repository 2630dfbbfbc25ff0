-- uses: harmonize_waves, cleaned_rows
SELECT given.age, count(*) AS n_before, count(*) FILTER (cleaned.age = given.age) AS n_after
FROM harmonize_waves AS given JOIN cleaned_rows AS cleaned USING (wave, response_id)
WHERE given.age < 18
GROUP BY given.age
