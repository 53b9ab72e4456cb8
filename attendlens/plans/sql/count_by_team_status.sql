SELECT timkerja_penerima_disposisi, kehadiran_penerima_disposisi, count(*) AS Jumlah
FROM disposition_log WHERE timkerja_penerima_disposisi IS NOT NULL
GROUP BY timkerja_penerima_disposisi, kehadiran_penerima_disposisi
