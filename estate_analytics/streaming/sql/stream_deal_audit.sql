SELECT DISTINCT seq AS id, ts::DATE AS event_date, strftime(ts, '%H:%M:%S') AS event_time,
       op AS operation, actor AS user_name
FROM deal_changes
