WITH e AS (
    SELECT DISTINCT ON (edit_id) edit_id, no, lower(trim(editor_email)) AS editor,
           CAST(date_trunc('month', edited_at AT TIME ZONE 'UTC') AS DATE) AS month,
           replace(lower(trim(column_name)), ' ', '_') AS col
    FROM cell_edits
)
SELECT editor, month, count(DISTINCT edit_id) AS edits, count(DISTINCT (no, col)) AS cells
FROM e GROUP BY editor, month
