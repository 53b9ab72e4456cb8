WITH k AS (
    SELECT nullif(regexp_replace(nomor_naskah, '^\s+|\s+$', '', 'g'), '') AS letter, nullif(lower(regexp_replace(regexp_replace(penerima_disposisi, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '') AS person, *
    FROM disposition_log
), c AS (
    SELECT letter, person, no, tanggal_naskah, nomor_naskah, asal_naskah, hal, isi_ringkas_surat, tim_kerja_terkait, link_zoom_meeting, tanggal_mulai, tanggal_selesai, keterangan_disposisi, penerima_disposisi, email_penerima_disposisi, timkerja_penerima_disposisi, kehadiran_penerima_disposisi, notulen_penerima_disposisi, keterangan, count(*) AS n
    FROM k WHERE letter IS NOT NULL AND person IS NOT NULL
    GROUP BY ALL
)
SELECT letter, person, CAST(sum(n) AS BIGINT) AS "rows", count(*) AS distinct_rows
FROM c GROUP BY letter, person HAVING sum(n) >= 2
