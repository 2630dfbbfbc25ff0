-- uses: harmonize_waves
SELECT wave, response_id, total_comp, coalesce(total_comp >= 70000, false)::DOUBLE AS high_pay FROM harmonize_waves
