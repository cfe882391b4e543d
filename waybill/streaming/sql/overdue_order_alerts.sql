SELECT order_id, promised_date, closed_ts
FROM (SELECT order_id, estimated_delivery_date AS promised_date, commit_ts AS promised_ts,
             estimated_delivery_date + INTERVAL 1 DAY AS deadline
      FROM typed_changes
      WHERE estimated_delivery_date IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY commit_ts, change_id) = 1)
LEFT JOIN (SELECT order_id, min(commit_ts) AS closed_ts
           FROM typed_changes
           WHERE change_type = 'delete' OR order_status IN ('delivered', 'canceled', 'unavailable')
           GROUP BY order_id) USING (order_id)
WHERE promised_ts < deadline AND deadline <= (SELECT max(commit_ts) FROM order_changes)
  AND (closed_ts IS NULL OR closed_ts >= deadline)
