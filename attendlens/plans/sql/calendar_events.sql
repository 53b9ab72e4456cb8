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
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY start_ts NULLS LAST, no NULLS LAST, end_ts NULLS LAST, timkerja_penerima_disposisi NULLS LAST, substr(isi_ringkas_surat, 1, 50) NULLS LAST, link_zoom_meeting NULLS LAST) AS event_no FROM timed
)
SELECT CAST(event_no AS VARCHAR) AS id,
       timkerja_penerima_disposisi AS calendarId,
       substr(isi_ringkas_surat, 1, 50) AS title,
       replace(substr(CAST(start_ts AS VARCHAR), 1, 19), ' ', 'T') AS "start",
       replace(substr(CAST(end_ts AS VARCHAR), 1, 19), ' ', 'T') AS "end",
       false AS isAllDay,
       'time' AS category,
       link_zoom_meeting AS location,
       'Disposisi ke: ' || coalesce(timkerja_penerima_disposisi, 'NA') AS body
FROM numbered
