-- The rows of "vectors", with their features also divided by the training deviations.
WITH cells AS (
    SELECT generate_subscripts(features, 1) AS place, unnest(features) AS number FROM vectors WHERE split = 'train'
), spread AS (
    SELECT place, CASE WHEN min(number) < max(number) THEN stddev_samp(number) END AS deviation
    FROM cells GROUP BY place
)
SELECT *, list_transform(features, lambda number, place: coalesce(number / deviations[place], 0)) AS scaled_features
FROM (SELECT *, (SELECT list(deviation ORDER BY place) FROM spread) AS deviations FROM vectors)
