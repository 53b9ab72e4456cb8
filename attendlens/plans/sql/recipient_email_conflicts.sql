WITH k AS (
    SELECT nullif(regexp_replace(penerima_disposisi, '^\s+|\s+$', '', 'g'), '') AS recipient,
           nullif(lower(regexp_replace(email_penerima_disposisi, '^\s+|\s+$', '', 'g')), '') AS email
    FROM disposition_log
), p AS (
    SELECT recipient, email, count(*) AS n FROM k
    WHERE recipient IS NOT NULL AND email IS NOT NULL AND email <> '-'
    GROUP BY recipient, email
)
SELECT recipient, list(email ORDER BY email) AS emails, CAST(sum(n) AS BIGINT) AS "rows"
FROM p GROUP BY recipient HAVING count(*) >= 2
