SELECT tanggal_naskah AS "Tanggal Naskah", nomor_naskah AS "Nomor Naskah", asal_naskah AS "Asal Naskah", hal AS "Hal", link_zoom_meeting AS "Link Zoom Meeting", tanggal_mulai AS "Tanggal Mulai", tanggal_selesai AS "Tanggal Selesai", timkerja_penerima_disposisi AS "Tim Kerja Penerima Disposisi", kehadiran_penerima_disposisi AS "Status Kehadiran", notulen_penerima_disposisi AS "Notulen"
FROM disposition_log
