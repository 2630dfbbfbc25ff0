-- uses: csv_fields, check_csv_headers
WITH translations(field_name, translation) AS (
    VALUES ('submitted', 'Sent at'), ('age', 'Alter'), ('gender', 'Geschlecht'), ('city', 'Where do you work?'),
           ('job_title', 'Job title'), ('experience_years', 'Berufserfahrung (Jahre)'),
           ('company_size', 'Firmengröße'), ('base_salary', 'Gross base pay per year')
), places AS (
    SELECT file_id, wave, field_name, len(fields) AS width, list_position(fields, header_text) AS own_place,
           coalesce(own_place, least(
               list_position(fields, lower(header_text)), list_position(fields, 'Q. ' || header_text),
               list_position(fields, header_text || '?'), list_position(fields, header_text || ' '),
               list_position(fields, translation))) AS place
    FROM csv_fields JOIN wave_headers USING (wave) LEFT JOIN translations USING (field_name)
    WHERE record_no = 0 AND file_id IN (SELECT file_id FROM check_csv_headers WHERE status = 'missing_columns')
), mapped AS (
    SELECT file_id, list_sort(list(field_name) FILTER (own_place IS NULL)) AS mapped_fields
    FROM places GROUP BY file_id HAVING count(place) = count(*)
), loaded AS (
    SELECT *
    FROM (
        SELECT file_id, record_no, places.wave, field_name, nullif(fields[place], '') AS answer
        FROM csv_fields JOIN places USING (file_id)
        WHERE record_no > 0 AND len(fields) = width
    )
    PIVOT (max(answer) FOR field_name IN (
        'submitted', 'age', 'gender', 'city', 'job_title', 'experience_years', 'seniority', 'work_language',
        'company_size', 'company_type', 'base_salary', 'bonus', 'stocks', 'prev_base_salary', 'prev_bonus',
        'prev_stocks', 'vacation_days', 'technology'))
)
SELECT loaded.*, mapped_fields FROM loaded JOIN mapped USING (file_id)
