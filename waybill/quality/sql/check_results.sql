SELECT TIMESTAMP '2018-09-17 03:00:00' AS run_ts, * FROM standard_checks
