SELECT DISTINCT file_name, fetched_at, currency,
       CASE WHEN day_at IS NULL AND rate_at IS NULL THEN 'header lacks TIME_PERIOD and OBS_VALUE'
            WHEN day_at IS NULL THEN 'header lacks TIME_PERIOD'
            WHEN rate_at IS NULL THEN 'header lacks OBS_VALUE'
            ELSE 'TIME_PERIOD is not a date' END AS reason
FROM feed_records
WHERE day_at IS NULL OR rate_at IS NULL OR (line_no > 1 AND rate_date IS NULL)
