-- uses: recoded_genders
SELECT * REPLACE (is_male::DOUBLE AS is_male) FROM recoded_genders
