SELECT response_id, delivery_id, saved_at AT TIME ZONE 'UTC' AS saved_at, * EXCLUDE (response_id, delivery_id, saved_at)
FROM (SELECT * FROM response_feed UNION ALL BY NAME SELECT * FROM survey_2020)
QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY saved_at DESC NULLS LAST, delivery_id DESC) = 1
