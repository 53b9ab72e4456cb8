WITH p AS (
    SELECT nullif(lower(regexp_replace(regexp_replace(penerima_disposisi, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '') AS person FROM disposition_log
), c AS (
    SELECT person, count(*) AS assignments FROM p WHERE person IS NOT NULL GROUP BY person
)
SELECT CAST(row_number() OVER (ORDER BY assignments DESC, person) AS INTEGER) AS rank, person, assignments
FROM c
ORDER BY assignments DESC, person
LIMIT 20
