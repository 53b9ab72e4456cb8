WITH vals AS (
    SELECT 'start' AS field, tanggal_mulai AS raw_value FROM disposition_log
    UNION ALL
    SELECT 'end' AS field, tanggal_selesai AS raw_value FROM disposition_log
), cleaned AS (
    SELECT field, raw_value, regexp_replace(replace(regexp_replace(replace(regexp_replace(raw_value, '^\s+|\s+$', '', 'g'), ' ', 'T'), 'T(\d):', 'T0\1:', 'g'), '/', '-'), '^(\d{1,2})-(\d{1,2})-(\d{4})', '\3-\1-\2') AS txt FROM vals
)
SELECT field, raw_value, count(*) AS "rows"
FROM cleaned
WHERE raw_value IS NOT NULL AND regexp_replace(raw_value, '^\s+|\s+$', '', 'g') <> ''
  AND (CASE WHEN regexp_full_match(txt, '\d{4}-\d{1,2}-\d{1,2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?') THEN TRY_CAST(txt AS TIMESTAMP) END) IS NULL
GROUP BY field, raw_value
