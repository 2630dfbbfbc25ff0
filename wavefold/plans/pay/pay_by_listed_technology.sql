-- uses: cleaned_rows
WITH RECURSIVE rules AS (
    SELECT *, row_number() OVER (ORDER BY rule_id) AS step FROM technology_rules
), pieces AS (
    SELECT wave, response_id, total_comp, trim(unnest(regexp_split_to_array(technology, ',|/| \+ | and ')), ' ') AS piece
    FROM cleaned_rows
), folded AS (
    SELECT DISTINCT piece, piece AS text, 0::BIGINT AS step FROM pieces WHERE piece <> ''
    UNION ALL
    SELECT piece, CASE WHEN NOT whole_value THEN replace(text, old_text, new_text)
                       WHEN text = old_text THEN new_text ELSE text END, rules.step
    FROM folded JOIN rules ON rules.step = folded.step + 1
), named AS (
    SELECT *, count(*) OVER (PARTITION BY wave, response_id) AS n_named,
           count(DISTINCT response_id) OVER (PARTITION BY wave) AS n_naming
    FROM (
        SELECT DISTINCT wave, response_id, total_comp, text
        FROM pieces JOIN folded USING (piece)
        WHERE step = (SELECT count(*) FROM rules)
    )
)
SELECT wave, text AS listed_technology, count(*) AS n_rows, count(*) FILTER (n_named = 1) AS n_alone,
       count(*) / max(n_naming) AS share, list_sort(list(total_comp))[(count(*) + 1) // 2] AS median_total
FROM named
GROUP BY wave, text
