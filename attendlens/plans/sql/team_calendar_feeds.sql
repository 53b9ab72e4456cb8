WITH cleaned AS (
    SELECT *, regexp_replace(replace(regexp_replace(replace(regexp_replace(tanggal_mulai, '^\s+|\s+$', '', 'g'), ' ', 'T'), 'T(\d):', 'T0\1:', 'g'), '/', '-'), '^(\d{1,2})-(\d{1,2})-(\d{4})', '\3-\1-\2') AS s_txt,
           regexp_replace(replace(regexp_replace(replace(regexp_replace(tanggal_selesai, '^\s+|\s+$', '', 'g'), ' ', 'T'), 'T(\d):', 'T0\1:', 'g'), '/', '-'), '^(\d{1,2})-(\d{1,2})-(\d{4})', '\3-\1-\2') AS e_txt,
           trim(nomor_naskah, E' \t\n\r\f\x0B') AS letter, lower(trim(email_penerima_disposisi, E' \t\n\r\f\x0B')) AS email
    FROM disposition_log
), timed AS (
    SELECT *, replace(substr(CAST(CASE WHEN regexp_full_match(s_txt, '\d{4}-\d{1,2}-\d{1,2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?') THEN TRY_CAST(s_txt AS TIMESTAMP) END AS VARCHAR), 1, 19), ' ', 'T') AS start_text,
           replace(substr(CAST(CASE WHEN regexp_full_match(e_txt, '\d{4}-\d{1,2}-\d{1,2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?') THEN TRY_CAST(e_txt AS TIMESTAMP) END AS VARCHAR), 1, 19), ' ', 'T') AS end_text
    FROM cleaned
), events AS (
    SELECT timkerja_penerima_disposisi AS calendarId, letter, min(substr(isi_ringkas_surat, 1, 50)) AS title, start_text, max(end_text) AS end_text,
           min(link_zoom_meeting) AS location, list_sort(coalesce(list(DISTINCT email) FILTER (WHERE email NOT IN ('', '-')), [])) AS attendees
    FROM timed WHERE letter <> '' AND timkerja_penerima_disposisi IS NOT NULL AND start_text IS NOT NULL
    GROUP BY ALL
)
SELECT calendarId, sha256(CAST(to_json([calendarId, letter, start_text]) AS VARCHAR)) || '@attendlens' AS uid, letter, title, start_text AS "start",
       CASE WHEN end_text > start_text THEN end_text END AS "end", location, attendees
FROM events
