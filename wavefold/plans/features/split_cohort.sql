-- uses: split_rows
SELECT wave, response_id, split FROM split_rows
