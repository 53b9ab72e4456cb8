WITH cleaned AS (
    SELECT *,
           regexp_replace(replace(regexp_replace(replace(regexp_replace(tanggal_mulai, '^\s+|\s+$', '', 'g'), ' ', 'T'), 'T(\d):', 'T0\1:', 'g'), '/', '-'), '^(\d{1,2})-(\d{1,2})-(\d{4})', '\3-\1-\2') AS s_txt,
           regexp_replace(replace(regexp_replace(replace(regexp_replace(tanggal_selesai, '^\s+|\s+$', '', 'g'), ' ', 'T'), 'T(\d):', 'T0\1:', 'g'), '/', '-'), '^(\d{1,2})-(\d{1,2})-(\d{4})', '\3-\1-\2') AS e_txt
    FROM disposition_log
), timed AS (
    SELECT *,
           CASE WHEN regexp_full_match(s_txt, '\d{4}-\d{1,2}-\d{1,2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?') THEN TRY_CAST(s_txt AS TIMESTAMP) END AS start_ts,
           CASE WHEN regexp_full_match(e_txt, '\d{4}-\d{1,2}-\d{1,2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?') THEN TRY_CAST(e_txt AS TIMESTAMP) END AS end_ts,
           nullif(lower(regexp_replace(regexp_replace(penerima_disposisi, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '') AS person,
           nullif(regexp_replace(nomor_naskah, '^\s+|\s+$', '', 'g'), '') AS letter
    FROM cleaned
), spans AS (
    SELECT DISTINCT person, letter, start_ts, end_ts FROM timed
    WHERE person IS NOT NULL AND letter IS NOT NULL AND end_ts > start_ts
)
SELECT DISTINCT a.person, a.letter AS letter_a, b.letter AS letter_b,
       greatest(a.start_ts, b.start_ts) AS overlap_start, least(a.end_ts, b.end_ts) AS overlap_end
FROM spans a JOIN spans b
  ON a.person = b.person AND a.letter < b.letter AND a.start_ts < b.end_ts AND b.start_ts < a.end_ts
