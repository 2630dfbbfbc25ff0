-- uses: answers
SELECT wave, response_id, gender,
       CASE WHEN gender IN ('Male', 'M') THEN true WHEN gender IN ('Female', 'F') THEN false END AS is_male
FROM answers
