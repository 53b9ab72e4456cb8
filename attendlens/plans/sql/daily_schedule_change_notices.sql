WITH edits AS (
    SELECT DISTINCT ON (edit_id) edit_id, no, replace(lower(trim(column_name)), ' ', '_') AS field, new_value, edited_at, CAST(edited_at AT TIME ZONE 'UTC' AS DATE) AS day
    FROM cell_edits
), fields AS (
    SELECT unnest(['tanggal_mulai', 'tanggal_selesai', 'link_zoom_meeting', 'penerima_disposisi']) AS field
), cells AS (
    SELECT DISTINCT s.no, trim(s.nomor_naskah, E' \t\n\r\f\x0B') AS letter, s.tanggal_mulai, s.tanggal_selesai, s.link_zoom_meeting, s.penerima_disposisi, e.day
    FROM disposition_log s JOIN edits e ON s.no = e.no
), numbered AS (
    SELECT row_number() OVER () AS cell, c.*, f.field,
           CASE f.field WHEN 'tanggal_mulai' THEN tanggal_mulai WHEN 'tanggal_selesai' THEN tanggal_selesai WHEN 'link_zoom_meeting' THEN link_zoom_meeting ELSE penerima_disposisi END AS base
    FROM cells c CROSS JOIN fields f
), latest AS (
    SELECT n.cell,
           row_number() OVER (PARTITION BY n.cell ORDER BY e.edited_at DESC, e.edit_id DESC) AS place_after,
           row_number() OVER (PARTITION BY n.cell, e.day < n.day ORDER BY e.edited_at DESC, e.edit_id DESC) AS place_before,
           e.day < n.day AS earlier, e.new_value
    FROM numbered n JOIN edits e ON e.no = n.no AND e.field = n.field AND e.day <= n.day
), versions AS (
    SELECT n.*,
           CASE WHEN b.cell IS NULL THEN n.base ELSE b.new_value END AS old_text,
           CASE WHEN a.cell IS NULL THEN n.base ELSE a.new_value END AS new_text
    FROM numbered n
    LEFT JOIN latest a ON a.cell = n.cell AND a.place_after = 1
    LEFT JOIN latest b ON b.cell = n.cell AND b.earlier AND b.place_before = 1
), shown AS (
    SELECT day, no, letter, field,
           max(CASE WHEN field = 'penerima_disposisi' THEN new_text END) OVER (PARTITION BY day, no, letter, tanggal_mulai, tanggal_selesai, link_zoom_meeting, penerima_disposisi) AS recipient,
           CASE WHEN field LIKE 'tanggal%' THEN substr(CAST(CASE WHEN regexp_full_match((regexp_replace(replace(regexp_replace(replace(regexp_replace(old_text, '^\s+|\s+$', '', 'g'), ' ', 'T'), 'T(\d):', 'T0\1:', 'g'), '/', '-'), '^(\d{1,2})-(\d{1,2})-(\d{4})', '\3-\1-\2')), '\d{4}-\d{1,2}-\d{1,2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?') THEN TRY_CAST((regexp_replace(replace(regexp_replace(replace(regexp_replace(old_text, '^\s+|\s+$', '', 'g'), ' ', 'T'), 'T(\d):', 'T0\1:', 'g'), '/', '-'), '^(\d{1,2})-(\d{1,2})-(\d{4})', '\3-\1-\2')) AS TIMESTAMP) END AS VARCHAR), 1, 19) ELSE old_text END AS old_value,
           CASE WHEN field LIKE 'tanggal%' THEN substr(CAST(CASE WHEN regexp_full_match((regexp_replace(replace(regexp_replace(replace(regexp_replace(new_text, '^\s+|\s+$', '', 'g'), ' ', 'T'), 'T(\d):', 'T0\1:', 'g'), '/', '-'), '^(\d{1,2})-(\d{1,2})-(\d{4})', '\3-\1-\2')), '\d{4}-\d{1,2}-\d{1,2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?') THEN TRY_CAST((regexp_replace(replace(regexp_replace(replace(regexp_replace(new_text, '^\s+|\s+$', '', 'g'), ' ', 'T'), 'T(\d):', 'T0\1:', 'g'), '/', '-'), '^(\d{1,2})-(\d{1,2})-(\d{4})', '\3-\1-\2')) AS TIMESTAMP) END AS VARCHAR), 1, 19) ELSE new_text END AS new_value
    FROM versions
)
SELECT DISTINCT day, no, letter, recipient, field, old_value, new_value FROM shown WHERE old_value IS DISTINCT FROM new_value
