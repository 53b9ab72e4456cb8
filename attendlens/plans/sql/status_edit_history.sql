WITH e AS (
    SELECT DISTINCT ON (edit_id) edit_id, no, new_value, edited_at, replace(lower(trim(column_name)), ' ', '_') AS col
    FROM cell_edits
)
SELECT no, CAST(row_number() OVER w AS INTEGER) AS seq, edit_id, edited_at, new_value,
       lag(new_value) OVER w AS previous_value
FROM e WHERE col = 'kehadiran_penerima_disposisi'
WINDOW w AS (PARTITION BY no ORDER BY edited_at, edit_id)
