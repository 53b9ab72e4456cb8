SELECT timkerja_penerima_disposisi AS TIM_KERJA,
       count(*) FILTER (WHERE kehadiran_penerima_disposisi IN ('HADIR', 'TIDAK HADIR', 'TANPA KETERANGAN')) AS TOTAL_DISPOSISI
FROM disposition_log WHERE timkerja_penerima_disposisi IS NOT NULL
GROUP BY timkerja_penerima_disposisi
