SELECT 'team_picker_choices' AS output, count(*) AS row_count
FROM (SELECT DISTINCT timkerja_penerima_disposisi FROM disposition_log)
UNION ALL
SELECT 'recipient_picker_choices', count(*) FROM (SELECT DISTINCT penerima_disposisi FROM disposition_log)
UNION ALL
SELECT 'calendar_events', count(*) FROM disposition_log
UNION ALL
SELECT 'schedule_table', count(*) FROM disposition_log
UNION ALL
SELECT 'team_attendance_counts', count(*) FROM (
    SELECT DISTINCT timkerja_penerima_disposisi, kehadiran_penerima_disposisi FROM disposition_log
    WHERE timkerja_penerima_disposisi IS NOT NULL)
UNION ALL
SELECT 'team_attendance_matrix', count(*) FROM (
    SELECT DISTINCT timkerja_penerima_disposisi FROM disposition_log WHERE timkerja_penerima_disposisi IS NOT NULL)
