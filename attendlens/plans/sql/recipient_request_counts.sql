WITH picks AS (
    SELECT DISTINCT request_id, p AS pick
    FROM (SELECT request_id, unnest(picks) AS p FROM selection_requests WHERE tab = 'recipient')
    WHERE p IS NOT NULL
), counted AS (
    SELECT penerima_disposisi, kehadiran_penerima_disposisi, count(*) AS Jumlah
    FROM disposition_log WHERE penerima_disposisi IS NOT NULL GROUP BY ALL
)
SELECT request_id, penerima_disposisi, kehadiran_penerima_disposisi, Jumlah
FROM picks JOIN counted ON pick = penerima_disposisi
ORDER BY request_id, penerima_disposisi, kehadiran_penerima_disposisi NULLS LAST
