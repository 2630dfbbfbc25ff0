-- uses: answers
SELECT wave, response_id, company_size,
       CASE company_size WHEN '11-50' THEN '10-50' WHEN '50-100' THEN '51-100' WHEN '100-1000' THEN '101-1000'
                         ELSE company_size END AS size_band
FROM answers
