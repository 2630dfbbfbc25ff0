-- The cohort's rows whose labels all occur in training, with each category's indicators.
-- uses: split_rows
WITH ranked AS (
    SELECT column_name, label, count(*) OVER (PARTITION BY column_name) AS n_labels,
           row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, label) AS place
    FROM (SELECT seniority, coalesce(company_size, 'None') AS company_size, company_type
          FROM split_rows WHERE split = 'train')
    UNPIVOT (label FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name, label
), blocks AS (
    SELECT column_name, label, [(slot = place)::DOUBLE FOR slot IN range(1, n_labels)] AS block FROM ranked
)
SELECT split_rows.*, level.block AS level_block, size.block AS size_block, kind.block AS type_block,
       level.block || size.block || kind.block AS indicators
FROM split_rows
JOIN blocks AS level ON level.column_name = 'seniority' AND level.label = seniority
JOIN blocks AS size ON size.column_name = 'company_size' AND size.label = coalesce(company_size, 'None')
JOIN blocks AS kind ON kind.column_name = 'company_type' AND kind.label = company_type
