SELECT timkerja_penerima_disposisi,
       count(*) FILTER (WHERE kehadiran_penerima_disposisi = 'HADIR') AS "HADIR",
       count(*) FILTER (WHERE kehadiran_penerima_disposisi = 'TIDAK HADIR') AS "TIDAK HADIR",
       count(*) FILTER (WHERE kehadiran_penerima_disposisi = 'TANPA KETERANGAN') AS "TANPA KETERANGAN"
FROM disposition_log WHERE timkerja_penerima_disposisi IS NOT NULL
GROUP BY timkerja_penerima_disposisi
