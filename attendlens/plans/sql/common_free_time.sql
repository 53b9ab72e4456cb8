WITH cleaned AS (
    SELECT *, regexp_replace(replace(regexp_replace(replace(regexp_replace(tanggal_mulai, '^\s+|\s+$', '', 'g'), ' ', 'T'), 'T(\d):', 'T0\1:', 'g'), '/', '-'), '^(\d{1,2})-(\d{1,2})-(\d{4})', '\3-\1-\2') AS s_txt,
           regexp_replace(replace(regexp_replace(replace(regexp_replace(tanggal_selesai, '^\s+|\s+$', '', 'g'), ' ', 'T'), 'T(\d):', 'T0\1:', 'g'), '/', '-'), '^(\d{1,2})-(\d{1,2})-(\d{4})', '\3-\1-\2') AS e_txt
    FROM disposition_log
), timed AS (
    SELECT *, CASE WHEN regexp_full_match(s_txt, '\d{4}-\d{1,2}-\d{1,2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?') THEN TRY_CAST(s_txt AS TIMESTAMP) END AS start_ts,
           CASE WHEN regexp_full_match(e_txt, '\d{4}-\d{1,2}-\d{1,2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?') THEN TRY_CAST(e_txt AS TIMESTAMP) END AS end_ts
    FROM cleaned
), meetings AS (
    SELECT DISTINCT lower(regexp_replace(trim(penerima_disposisi, E' \t\n\r\f\x0B'), '\s+', ' ', 'g')) AS person, start_ts, end_ts
    FROM timed WHERE end_ts > start_ts
), picks AS (
    SELECT request_id, CAST(requested_at AT TIME ZONE 'UTC' AS DATE) + INTERVAL 1 DAY AS opens, unnest(picks) AS name
    FROM selection_requests WHERE tab = 'recipient'
), people AS (
    SELECT DISTINCT request_id, opens, lower(regexp_replace(trim(name, E' \t\n\r\f\x0B'), '\s+', ' ', 'g')) AS person
    FROM picks WHERE trim(name, E' \t\n\r\f\x0B') <> ''
), requests AS (
    SELECT request_id, opens, opens + INTERVAL 7 DAY AS closes, CAST(count(*) AS INTEGER) AS people FROM people GROUP BY ALL
), busy AS (
    SELECT request_id, greatest(start_ts, opens) AS busy_from, least(end_ts, opens + INTERVAL 7 DAY) AS busy_to
    FROM people JOIN meetings USING (person) WHERE start_ts < opens + INTERVAL 7 DAY AND end_ts > opens
    UNION ALL SELECT request_id, opens, opens FROM requests
    UNION ALL SELECT request_id, closes, closes FROM requests
), gaps AS (
    SELECT request_id, max(busy_to) OVER (PARTITION BY request_id ORDER BY busy_from, busy_to ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS free_start, busy_from AS free_end
    FROM busy
)
SELECT request_id, people, free_start, free_end FROM gaps JOIN requests USING (request_id) WHERE free_end > free_start
