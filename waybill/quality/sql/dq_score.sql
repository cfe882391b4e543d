SELECT run_ts, count(*) AS checks, CAST(sum(h.failed_rows) AS BIGINT) AS failed_rows,
       CAST(sum(total_rows) AS BIGINT) AS checked_rows, 1 - sum(h.failed_rows) / nullif(sum(total_rows), 0) AS dq_score
FROM dq_history h
GROUP BY run_ts
