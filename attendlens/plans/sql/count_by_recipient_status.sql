SELECT penerima_disposisi, kehadiran_penerima_disposisi, count(*) AS Jumlah
FROM disposition_log
WHERE penerima_disposisi IS NOT NULL
GROUP BY penerima_disposisi, kehadiran_penerima_disposisi
ORDER BY penerima_disposisi, kehadiran_penerima_disposisi NULLS LAST
