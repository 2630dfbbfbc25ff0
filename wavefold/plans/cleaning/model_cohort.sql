-- uses: cohort_rows, technology_groups
SELECT cohort_rows.* EXCLUDE (high_pay), technology_group, high_pay
FROM cohort_rows LEFT JOIN technology_groups USING (technology)
