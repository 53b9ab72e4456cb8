WITH c AS (
    SELECT no, tanggal_naskah, nomor_naskah, asal_naskah, hal, isi_ringkas_surat, tim_kerja_terkait, link_zoom_meeting, tanggal_mulai, tanggal_selesai, keterangan_disposisi, penerima_disposisi, email_penerima_disposisi, timkerja_penerima_disposisi, kehadiran_penerima_disposisi, notulen_penerima_disposisi, keterangan, count(*) AS n FROM disposition_log WHERE no IS NOT NULL GROUP BY ALL
)
SELECT no, CAST(sum(n) AS BIGINT) AS "rows", count(*) AS distinct_rows
FROM c GROUP BY no HAVING count(*) >= 2
