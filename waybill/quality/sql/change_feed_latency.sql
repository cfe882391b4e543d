SELECT arrival_date, len(delays) AS changes, resent_rows, delays[(len(delays) + 1) // 2] AS median_delay_minutes,
       delays[(99 * len(delays) + 99) // 100] AS p99_delay_minutes, delays[-1] AS max_delay_minutes
FROM (SELECT CAST(arrived_ts AS DATE) AS arrival_date, CAST(sum(copies - 1) AS BIGINT) AS resent_rows,
             list_sort(list(CAST(floor(date_sub('second', commit_ts, arrived_ts) / 60) AS BIGINT))) AS delays
      FROM (SELECT change_id, commit_ts, arrived_ts, count(*) AS copies FROM order_changes GROUP BY ALL)
      GROUP BY arrival_date)
