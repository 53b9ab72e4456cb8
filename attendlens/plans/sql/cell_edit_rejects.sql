WITH e AS (
    SELECT DISTINCT ON (edit_id) edit_id, no, column_name, replace(lower(trim(column_name)), ' ', '_') AS col
    FROM cell_edits
)
SELECT edit_id, no, column_name,
       CASE WHEN col NOT IN ('kehadiran_penerima_disposisi', 'notulen_penerima_disposisi', 'tanggal_mulai', 'tanggal_selesai', 'timkerja_penerima_disposisi', 'penerima_disposisi', 'link_zoom_meeting', 'keterangan') THEN 'unknown_column' ELSE 'unknown_row' END AS reason
FROM e
WHERE col NOT IN ('kehadiran_penerima_disposisi', 'notulen_penerima_disposisi', 'tanggal_mulai', 'tanggal_selesai', 'timkerja_penerima_disposisi', 'penerima_disposisi', 'link_zoom_meeting', 'keterangan') OR no NOT IN (SELECT no FROM disposition_log WHERE no IS NOT NULL)
