WITH picks AS (
    SELECT DISTINCT request_id, p AS pick
    FROM (SELECT request_id, unnest(picks) AS p FROM selection_requests WHERE tab = 'team')
    WHERE p IS NOT NULL
), m AS (
    SELECT timkerja_penerima_disposisi AS TIM_KERJA,
           count(*) FILTER (WHERE kehadiran_penerima_disposisi IN ('HADIR', 'TIDAK HADIR', 'TANPA KETERANGAN')) AS TOTAL_DISPOSISI,
           count(*) FILTER (WHERE kehadiran_penerima_disposisi = 'HADIR') AS HADIR,
           count(*) FILTER (WHERE kehadiran_penerima_disposisi = 'TANPA KETERANGAN') AS TANPA_KETERANGAN,
           count(*) FILTER (WHERE kehadiran_penerima_disposisi = 'TIDAK HADIR') AS TIDAK_HADIR
    FROM disposition_log WHERE timkerja_penerima_disposisi IS NOT NULL
    GROUP BY timkerja_penerima_disposisi
)
SELECT request_id, m.*
FROM picks JOIN m ON pick = TIM_KERJA
ORDER BY request_id, TIM_KERJA
