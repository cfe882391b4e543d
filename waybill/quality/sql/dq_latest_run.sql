SELECT * FROM dq_history QUALIFY rank() OVER (ORDER BY run_ts DESC) = 1
