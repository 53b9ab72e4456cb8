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
), d AS (
    SELECT timkerja_penerima_disposisi, CAST(epoch_us(end_ts) - epoch_us(start_ts) AS DOUBLE) / 60000000.0 AS m
    FROM timed WHERE end_ts >= start_ts
)
SELECT timkerja_penerima_disposisi, count(*) AS meetings, min(m) AS min_minutes, max(m) AS max_minutes, avg(m) AS mean_minutes
FROM d GROUP BY timkerja_penerima_disposisi
