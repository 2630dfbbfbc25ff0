-- uses: upsert_feed_responses
SELECT * FROM upsert_feed_responses
