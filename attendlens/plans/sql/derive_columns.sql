WITH timed AS (
    SELECT *,
           CASE WHEN regexp_full_match(regexp_replace(replace(regexp_replace(replace(regexp_replace(tanggal_mulai, '^\s+|\s+$', '', 'g'), ' ', 'T'), 'T(\d):', 'T0\1:', 'g'), '/', '-'), '^(\d{1,2})-(\d{1,2})-(\d{4})', '\3-\1-\2'), '\d{4}-\d{1,2}-\d{1,2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?') THEN TRY_CAST(regexp_replace(replace(regexp_replace(replace(regexp_replace(tanggal_mulai, '^\s+|\s+$', '', 'g'), ' ', 'T'), 'T(\d):', 'T0\1:', 'g'), '/', '-'), '^(\d{1,2})-(\d{1,2})-(\d{4})', '\3-\1-\2') AS TIMESTAMP) END AS start_ts,
           CASE WHEN regexp_full_match(regexp_replace(replace(regexp_replace(replace(regexp_replace(tanggal_selesai, '^\s+|\s+$', '', 'g'), ' ', 'T'), 'T(\d):', 'T0\1:', 'g'), '/', '-'), '^(\d{1,2})-(\d{1,2})-(\d{4})', '\3-\1-\2'), '\d{4}-\d{1,2}-\d{1,2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?') THEN TRY_CAST(regexp_replace(replace(regexp_replace(replace(regexp_replace(tanggal_selesai, '^\s+|\s+$', '', 'g'), ' ', 'T'), 'T(\d):', 'T0\1:', 'g'), '/', '-'), '^(\d{1,2})-(\d{1,2})-(\d{4})', '\3-\1-\2') AS TIMESTAMP) END AS end_ts
    FROM disposition_log
)
SELECT no, timkerja_penerima_disposisi AS calendarId, substr(isi_ringkas_surat, 1, 50) AS title,
       replace(substr(CAST(start_ts AS VARCHAR), 1, 19), ' ', 'T') AS "start",
       replace(substr(CAST(end_ts AS VARCHAR), 1, 19), ' ', 'T') AS "end",
       false AS isAllDay, 'time' AS category, link_zoom_meeting AS location,
       'Disposisi ke: ' || coalesce(timkerja_penerima_disposisi, 'NA') AS body
FROM timed
