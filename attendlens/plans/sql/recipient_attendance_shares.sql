WITH counted AS (
    SELECT penerima_disposisi, kehadiran_penerima_disposisi, count(*) AS Jumlah
    FROM disposition_log
    WHERE penerima_disposisi IS NOT NULL
    GROUP BY penerima_disposisi, kehadiran_penerima_disposisi
), totalled AS (
    SELECT *, CAST(sum(Jumlah) OVER (PARTITION BY penerima_disposisi) AS BIGINT) AS Total
    FROM counted
)
SELECT penerima_disposisi, kehadiran_penerima_disposisi, Jumlah, Total,
       CAST(Jumlah AS DOUBLE) / Total * 100 AS Persentase
FROM totalled
ORDER BY penerima_disposisi, Persentase DESC, kehadiran_penerima_disposisi NULLS LAST
