SELECT file_name, fetched_at, currency, rate_date, rate_per_eur
FROM feed_records
WHERE line_no > 1 AND isfinite(rate_per_eur) AND file_name NOT IN (SELECT file_name FROM rate_feed_rejects)
