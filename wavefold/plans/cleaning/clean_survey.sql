-- uses: cleaned_rows, technology_groups
SELECT cleaned_rows.*, technology_group FROM cleaned_rows LEFT JOIN technology_groups USING (technology)
