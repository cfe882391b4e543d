SELECT *, TRY_CAST(regexp_extract(review_score, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) AS score FROM raw_order_reviews
