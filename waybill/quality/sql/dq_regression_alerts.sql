WITH results AS (
    SELECT run_ts, check_id, sum(failed_rows) AS failed, sum(total_rows) AS total
    FROM dq_history
    GROUP BY run_ts, check_id
    HAVING total > 0
)
SELECT r.run_ts, r.check_id, p.run_ts AS previous_run_ts, r.failed / r.total AS failed_share,
       p.failed / p.total AS previous_share, p.failed = 0 AS newly_failing
FROM results r
ASOF JOIN results p ON r.check_id = p.check_id AND r.run_ts > p.run_ts
WHERE r.failed * p.total > p.failed * r.total
