WITH cleaned AS (
    SELECT *, regexp_replace(replace(regexp_replace(replace(regexp_replace(tanggal_mulai, '^\s+|\s+$', '', 'g'), ' ', 'T'), 'T(\d):', 'T0\1:', 'g'), '/', '-'), '^(\d{1,2})-(\d{1,2})-(\d{4})', '\3-\1-\2') AS s_txt,
           regexp_replace(replace(regexp_replace(replace(regexp_replace(tanggal_selesai, '^\s+|\s+$', '', 'g'), ' ', 'T'), 'T(\d):', 'T0\1:', 'g'), '/', '-'), '^(\d{1,2})-(\d{1,2})-(\d{4})', '\3-\1-\2') AS e_txt
    FROM disposition_log
), timed AS (
    SELECT *, CASE WHEN regexp_full_match(s_txt, '\d{4}-\d{1,2}-\d{1,2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?') THEN TRY_CAST(s_txt AS TIMESTAMP) END AS start_ts,
           CASE WHEN regexp_full_match(e_txt, '\d{4}-\d{1,2}-\d{1,2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?') THEN TRY_CAST(e_txt AS TIMESTAMP) END AS end_ts
    FROM cleaned
), dated AS (
    SELECT *, trim(tanggal_naskah, E' \t\n\r\f\x0B') AS d, trim(asal_naskah, E' \t\n\r\f\x0B') AS sender FROM timed
), read AS (
    SELECT *, TRY_CAST(CASE
        WHEN regexp_full_match(d, '\d{4}-\d{1,2}-\d{1,2}') THEN d
        WHEN regexp_full_match(d, '\d{1,2}/\d{1,2}/\d{4}') THEN split_part(d, '/', 3) || '-' || split_part(d, '/', 2) || '-' || split_part(d, '/', 1)
        WHEN regexp_full_match(d, '\d{1,2}\s+[A-Za-z]+\s+\d{4}')
        THEN regexp_extract(d, '\d{4}$') || '-' || list_position(['januari', 'februari', 'maret', 'april', 'mei', 'juni', 'juli', 'agustus', 'september', 'oktober', 'november', 'desember'], lower(regexp_extract(d, '[A-Za-z]+'))) || '-' || regexp_extract(d, '^\d+')
    END AS DATE) AS letter_date FROM dated
), lags AS (
    SELECT sender, timkerja_penerima_disposisi, date_diff('day', letter_date, CAST(start_ts AS DATE)) AS days FROM read WHERE sender <> ''
)
SELECT sender, timkerja_penerima_disposisi, count(*) AS assignments, CAST(min(days) AS INTEGER) AS min_days, median(days) AS median_days, avg(days) AS mean_days, CAST(max(days) AS INTEGER) AS max_days
FROM lags WHERE days IS NOT NULL GROUP BY sender, timkerja_penerima_disposisi
