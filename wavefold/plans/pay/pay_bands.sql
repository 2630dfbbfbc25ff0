-- uses: cohort_rows
SELECT wave, seniority, len(pay) AS n_rows, pay[ceil(0.25 * len(pay))::BIGINT] AS p25,
       pay[ceil(0.5 * len(pay))::BIGINT] AS p50, pay[ceil(0.75 * len(pay))::BIGINT] AS p75
FROM (SELECT wave, seniority, list(total_comp ORDER BY total_comp) AS pay FROM cohort_rows GROUP BY ALL)
