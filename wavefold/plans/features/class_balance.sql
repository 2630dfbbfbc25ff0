-- uses: split_rows
WITH classes AS (
    SELECT unnest(['train', 'test']) AS split, label_name, label_value::DOUBLE AS label_value
    FROM (VALUES ('high_pay', 0), ('high_pay', 1), ('is_male', 0), ('is_male', 1)) AS listed(label_name, label_value)
)
SELECT split, label_name, label_value,
       count(*) FILTER (CASE label_name WHEN 'high_pay' THEN high_pay ELSE is_male END = label_value) AS n_rows,
       n_rows / nullif(count(response_id), 0) AS share
FROM classes LEFT JOIN split_rows USING (split)
GROUP BY split, label_name, label_value
