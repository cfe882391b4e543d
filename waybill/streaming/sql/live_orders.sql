SELECT * EXCLUDE (change_id, commit_ts, arrived_ts, change_type), change_id AS last_change_id,
       commit_ts AS last_commit_ts
FROM typed_changes
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY commit_ts DESC, change_id DESC) = 1
    AND change_type <> 'delete'
