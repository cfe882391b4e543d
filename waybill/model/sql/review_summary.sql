SELECT order_id, min(score) AS review_score_min, round(100 * sum(score) / count(score)) / 100 AS review_score_avg,
       count(*) AS review_count
FROM scored_reviews
GROUP BY order_id
