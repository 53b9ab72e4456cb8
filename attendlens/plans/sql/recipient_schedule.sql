WITH cleaned AS (
    SELECT *,
           regexp_replace(replace(regexp_replace(replace(regexp_replace(tanggal_mulai, '^\s+|\s+$', '', 'g'), ' ', 'T'), 'T(\d):', 'T0\1:', 'g'), '/', '-'), '^(\d{1,2})-(\d{1,2})-(\d{4})', '\3-\1-\2') AS s_txt,
           regexp_replace(replace(regexp_replace(replace(regexp_replace(tanggal_selesai, '^\s+|\s+$', '', 'g'), ' ', 'T'), 'T(\d):', 'T0\1:', 'g'), '/', '-'), '^(\d{1,2})-(\d{1,2})-(\d{4})', '\3-\1-\2') AS e_txt
    FROM disposition_log
    WHERE penerima_disposisi IS NOT NULL
), timed AS (
    SELECT *,
           CASE WHEN regexp_full_match(s_txt, '\d{4}-\d{1,2}-\d{1,2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?') THEN TRY_CAST(s_txt AS TIMESTAMP) END AS start_ts,
           CASE WHEN regexp_full_match(e_txt, '\d{4}-\d{1,2}-\d{1,2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?') THEN TRY_CAST(e_txt AS TIMESTAMP) END AS end_ts
    FROM cleaned
)
SELECT penerima_disposisi AS Penerima_Disposisi, tanggal_naskah AS Tanggal_Naskah, nomor_naskah AS Nomor_Naskah, asal_naskah AS Asal_Naskah, hal AS Hal,
       link_zoom_meeting AS Link_Zoom_Meeting,
       substr(CAST(start_ts AS VARCHAR), 1, 19) AS Tanggal_Mulai,
       substr(CAST(end_ts AS VARCHAR), 1, 19) AS Tanggal_Selesai,
       timkerja_penerima_disposisi AS Tim_Kerja_Penerima_Disposisi,
       kehadiran_penerima_disposisi AS Status_Kehadiran,
       notulen_penerima_disposisi AS Notulen
FROM timed
ORDER BY start_ts NULLS LAST, no NULLS LAST
