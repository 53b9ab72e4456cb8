WITH cleaned AS (
    SELECT *,
           regexp_replace(replace(regexp_replace(replace(regexp_replace(tanggal_mulai, '^\s+|\s+$', '', 'g'), ' ', 'T'), 'T(\d):', 'T0\1:', 'g'), '/', '-'), '^(\d{1,2})-(\d{1,2})-(\d{4})', '\3-\1-\2') AS s_txt,
           regexp_replace(replace(regexp_replace(replace(regexp_replace(tanggal_selesai, '^\s+|\s+$', '', 'g'), ' ', 'T'), 'T(\d):', 'T0\1:', 'g'), '/', '-'), '^(\d{1,2})-(\d{1,2})-(\d{4})', '\3-\1-\2') AS e_txt
    FROM disposition_log
), timed AS (
    SELECT *,
           CASE WHEN regexp_full_match(s_txt, '\d{4}-\d{1,2}-\d{1,2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?') THEN TRY_CAST(s_txt AS TIMESTAMP) END AS start_ts,
           CASE WHEN regexp_full_match(e_txt, '\d{4}-\d{1,2}-\d{1,2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?') THEN TRY_CAST(e_txt AS TIMESTAMP) END AS end_ts
    FROM cleaned
), spans AS (
    SELECT CAST(start_ts AS DATE) AS d0,
           CASE WHEN end_ts IS NOT NULL AND end_ts >= start_ts THEN CAST(end_ts AS DATE) ELSE CAST(start_ts AS DATE) END AS d1,
           nullif(regexp_replace(nomor_naskah, '^\s+|\s+$', '', 'g'), '') AS letter
    FROM timed
    WHERE start_ts IS NOT NULL
), days AS (
    SELECT unnest(generate_series(d0, d1, INTERVAL 1 DAY))::DATE AS day, letter FROM spans
)
SELECT day, count(*) AS assignments, count(DISTINCT letter) AS letters
FROM days
GROUP BY day
ORDER BY day
