WITH counted AS (
    SELECT timkerja_penerima_disposisi, kehadiran_penerima_disposisi, count(*) AS Jumlah
    FROM disposition_log WHERE timkerja_penerima_disposisi IS NOT NULL
    GROUP BY timkerja_penerima_disposisi, kehadiran_penerima_disposisi
), totalled AS (
    SELECT *, CAST(sum(Jumlah) OVER (PARTITION BY timkerja_penerima_disposisi) AS BIGINT) AS Total FROM counted
)
SELECT *, CAST(Jumlah AS DOUBLE) / Total * 100 AS Persentase FROM totalled
