SELECT timkerja_penerima_disposisi, penerima_disposisi, count(*) AS "rows"
FROM disposition_log
WHERE kehadiran_penerima_disposisi = 'HADIR'
  AND (notulen_penerima_disposisi IS NULL OR trim(notulen_penerima_disposisi) = '')
GROUP BY timkerja_penerima_disposisi, penerima_disposisi
