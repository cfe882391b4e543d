WITH islands AS (
    SELECT order_id, commit_ts, CASE WHEN change_type = 'delete' THEN 'deleted' ELSE order_status END AS status,
           row_number() OVER (PARTITION BY order_id ORDER BY commit_ts, change_id) AS step,
           row_number() OVER (PARTITION BY order_id, status ORDER BY commit_ts, change_id) AS step_in_status
    FROM typed_changes
)
SELECT order_id, CAST(row_number() OVER versions AS INTEGER) AS version, status AS order_status,
       min(commit_ts) AS valid_from, lead(min(commit_ts)) OVER versions AS valid_to,
       lead(min(commit_ts)) OVER versions IS NULL AS is_current, count(*) AS changes
FROM islands
GROUP BY order_id, status, step - step_in_status
WINDOW versions AS (PARTITION BY order_id ORDER BY min(step))
