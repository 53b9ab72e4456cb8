SELECT penerima_disposisi, min(no) AS first_no
FROM disposition_log
GROUP BY penerima_disposisi
ORDER BY first_no NULLS LAST, penerima_disposisi NULLS LAST
