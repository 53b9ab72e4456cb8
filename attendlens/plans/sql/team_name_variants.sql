WITH t AS (
    SELECT timkerja_penerima_disposisi AS team, count(*) AS "rows"
    FROM disposition_log WHERE timkerja_penerima_disposisi IS NOT NULL
    GROUP BY timkerja_penerima_disposisi
), k AS (
    SELECT team, lower(regexp_replace(regexp_replace(team, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS team_key, "rows" FROM t
)
SELECT team, team_key, "rows", CAST(count(*) OVER (PARTITION BY team_key) AS INTEGER) AS variants
FROM k
