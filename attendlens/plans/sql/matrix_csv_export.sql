SELECT timkerja_penerima_disposisi AS TIM_KERJA,
       count(*) FILTER (WHERE kehadiran_penerima_disposisi IN ('HADIR', 'TANPA KETERANGAN', 'TIDAK HADIR')) AS TOTAL_DISPOSISI,
       count(*) FILTER (WHERE kehadiran_penerima_disposisi = 'HADIR') AS HADIR,
       count(*) FILTER (WHERE kehadiran_penerima_disposisi = 'TANPA KETERANGAN') AS TANPA_KETERANGAN,
       count(*) FILTER (WHERE kehadiran_penerima_disposisi = 'TIDAK HADIR') AS TIDAK_HADIR
FROM disposition_log
WHERE timkerja_penerima_disposisi IS NOT NULL
GROUP BY timkerja_penerima_disposisi
ORDER BY TIM_KERJA
