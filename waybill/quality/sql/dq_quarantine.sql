SELECT * FROM check_failures WHERE check_id IS NOT NULL
