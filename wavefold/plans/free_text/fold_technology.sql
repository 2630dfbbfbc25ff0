-- uses: answers, technology_groups
SELECT technology, technology_group, rule_ids, count(*) AS n_rows
FROM answers JOIN technology_groups USING (technology)
GROUP BY ALL
