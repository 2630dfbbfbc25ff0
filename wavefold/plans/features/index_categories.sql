-- uses: split_rows, technology_groups
SELECT column_name, label,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, label) - 1)::INTEGER AS label_index,
       count(*) AS n_rows
FROM (
    SELECT coalesce(COLUMNS('^(seniority|company_size|company_type|job_title|technology_group)$'), 'None')
    FROM split_rows LEFT JOIN technology_groups USING (technology)
    WHERE split = 'train'
) UNPIVOT (label FOR column_name IN (COLUMNS(*)))
GROUP BY column_name, label
