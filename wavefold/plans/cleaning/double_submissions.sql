-- uses: harmonize_waves
SELECT wave, unnest(ids) AS response_id, list_min(ids) AS first_response_id, len(ids) AS group_size
FROM (SELECT * EXCLUDE (response_id), list(response_id) AS ids FROM harmonize_waves GROUP BY ALL)
WHERE len(ids) > 1
