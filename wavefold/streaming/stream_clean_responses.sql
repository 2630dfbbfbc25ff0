-- uses: feed_answers AS answers, clean_survey
SELECT * EXCLUDE (wave) FROM clean_survey
