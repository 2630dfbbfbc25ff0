-- Each distinct technology answer after all spelling rules, and the rules that changed it.
-- uses: answers
WITH RECURSIVE rules AS (
    SELECT *, row_number() OVER (ORDER BY rule_id) AS step FROM technology_rules
), folded AS (
    SELECT DISTINCT technology, technology AS text, []::BIGINT[] AS rule_ids, 0::BIGINT AS step
    FROM answers WHERE technology IS NOT NULL
    UNION ALL
    SELECT technology, after, CASE WHEN after = text THEN rule_ids ELSE list_append(rule_ids, rule_id) END, step
    FROM (
        SELECT technology, text, rule_ids, rule_id, rules.step,
               CASE WHEN NOT whole_value THEN replace(text, old_text, new_text)
                    WHEN text = old_text THEN new_text ELSE text END AS after
        FROM folded JOIN rules ON rules.step = folded.step + 1
    )
)
SELECT technology, text AS technology_group, rule_ids FROM folded WHERE step = (SELECT count(*) FROM rules)
