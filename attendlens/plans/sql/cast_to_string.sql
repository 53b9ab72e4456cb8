SELECT CAST(no AS VARCHAR) AS no, timkerja_penerima_disposisi AS calendarId, link_zoom_meeting AS location FROM disposition_log
