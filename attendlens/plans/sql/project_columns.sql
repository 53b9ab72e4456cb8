SELECT tanggal_naskah, nomor_naskah, asal_naskah, hal, link_zoom_meeting, tanggal_mulai, tanggal_selesai, timkerja_penerima_disposisi, kehadiran_penerima_disposisi, notulen_penerima_disposisi
FROM disposition_log
