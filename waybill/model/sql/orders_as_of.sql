SELECT * EXCLUDE (arrived_ts, change_type)
FROM typed_changes
WHERE commit_ts < '2018-09-17'
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY commit_ts DESC, change_id DESC) = 1
    AND change_type <> 'delete'
