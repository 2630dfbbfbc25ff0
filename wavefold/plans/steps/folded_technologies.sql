-- uses: answers, technology_groups
SELECT wave, response_id, technology, technology_group FROM answers LEFT JOIN technology_groups USING (technology)
