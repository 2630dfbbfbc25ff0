-- uses: split_rows, technology_groups, index_categories
WITH labels AS (SELECT *, max(label_index) OVER (PARTITION BY column_name) AS n_places FROM index_categories)
SELECT wave, response_id, split, title.n_places + tech.n_places AS vector_size,
       list_filter([nullif(title.label_index, title.n_places),
                    title.n_places + nullif(tech.label_index, tech.n_places)],
                   lambda place: place IS NOT NULL) AS active_places
FROM split_rows LEFT JOIN technology_groups USING (technology)
JOIN labels AS title ON title.column_name = 'job_title' AND title.label = coalesce(job_title, 'None')
JOIN labels AS tech ON tech.column_name = 'technology_group' AND tech.label = coalesce(technology_group, 'None')
