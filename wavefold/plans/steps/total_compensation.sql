-- uses: harmonize_waves
SELECT wave, response_id, base_salary, total_comp, prev_base_salary, prev_total_comp FROM harmonize_waves
