SELECT order_status, CAST(midnight AS DATE) AS day, count(*) AS orders
FROM (SELECT order_status,
             unnest(generate_series(CAST(valid_from AS DATE),
                                    coalesce(CAST(valid_to AS DATE) - 1,
                                             (SELECT CAST(max(commit_ts) AS DATE) FROM order_changes)),
                                    INTERVAL 1 DAY)) AS midnight
      FROM order_status_history)
GROUP BY order_status, day
