-- uses: load_survey_csv AS answers, clean_survey
SELECT * FROM clean_survey
