-- uses: cleaned_rows
SELECT wave, response_id, city, total_comp,
       CASE WHEN city IS NOT NULL THEN count(*) OVER peers END AS n_peers,
       CASE WHEN city IS NOT NULL THEN rank() OVER (peers ORDER BY total_comp DESC) END AS pay_rank,
       CASE WHEN city IS NOT NULL THEN cume_dist() OVER (peers ORDER BY total_comp) END AS share_at_or_below
FROM cleaned_rows
WINDOW peers AS (PARTITION BY wave, city)
