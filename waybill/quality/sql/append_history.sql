SELECT * FROM dq_history UNION ALL SELECT * FROM check_results
