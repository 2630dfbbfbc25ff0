-- The cohort with its split.
-- uses: cohort_rows
SELECT *, CASE WHEN left(md5('1:' || response_id), 8) < 'cccccccd' THEN 'train' ELSE 'test' END AS split
FROM cohort_rows
