SELECT 2018 AS wave, response_id, current_salary AS base_salary, current_salary AS total_comp FROM survey_2018
