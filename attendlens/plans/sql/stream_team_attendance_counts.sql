WITH counted AS (
    SELECT timkerja_penerima_disposisi, kehadiran_penerima_disposisi, count(*) AS Jumlah
    FROM disposition_log
    GROUP BY ALL
)
SELECT *, CAST(sum(Jumlah) OVER (PARTITION BY timkerja_penerima_disposisi) AS BIGINT) AS Total_Disposisi
FROM counted
