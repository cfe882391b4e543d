SELECT order_status, month, entered, still_in_status, stays[(len(stays) + 1) // 2] AS median_hours,
       stays[(9 * len(stays) + 9) // 10] AS p90_hours, stays[-1] AS max_hours
FROM (SELECT order_status, CAST(date_trunc('month', valid_from) AS DATE) AS month, count(*) AS entered,
             count(*) FILTER (is_current) AS still_in_status,
             list_sort(list(date_sub('hour', valid_from, valid_to)) FILTER (NOT is_current)) AS stays
      FROM order_status_history
      GROUP BY order_status, month)
