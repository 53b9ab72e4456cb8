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
), k AS (
    SELECT nullif(regexp_replace(nomor_naskah, '^\s+|\s+$', '', 'g'), '') AS letter, nullif(lower(regexp_replace(regexp_replace(penerima_disposisi, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '') AS person, * FROM timed
)
SELECT letter, count(*) AS assignments, count(DISTINCT person) AS recipients,
       count(*) FILTER (WHERE kehadiran_penerima_disposisi = 'HADIR') AS hadir,
       count(*) FILTER (WHERE kehadiran_penerima_disposisi = 'TIDAK HADIR') AS tidak_hadir,
       count(*) FILTER (WHERE kehadiran_penerima_disposisi = 'TANPA KETERANGAN') AS tanpa_keterangan,
       count(*) FILTER (WHERE kehadiran_penerima_disposisi IS NOT NULL AND kehadiran_penerima_disposisi NOT IN ('HADIR', 'TIDAK HADIR', 'TANPA KETERANGAN')) AS other_status,
       count(*) FILTER (WHERE kehadiran_penerima_disposisi IS NULL) AS no_status,
       min(start_ts) AS first_start
FROM k WHERE letter IS NOT NULL
GROUP BY letter
