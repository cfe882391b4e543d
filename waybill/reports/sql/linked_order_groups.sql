WITH RECURSIVE reachable(order_id, other) AS (
    SELECT order_id, order_id FROM raw_order_reviews WHERE order_id IS NOT NULL
    UNION
    SELECT reachable.order_id, b.order_id
    FROM reachable
    JOIN raw_order_reviews a ON a.order_id = reachable.other
    JOIN raw_order_reviews b ON b.review_id = a.review_id AND b.order_id IS NOT NULL
)
SELECT reachable.order_id, min(other) AS group_id, count(DISTINCT other) AS group_orders,
       count(DISTINCT review_id) AS group_reviews, min(score) AS worst_score
FROM reachable
JOIN scored_reviews r ON r.order_id = reachable.other
GROUP BY reachable.order_id
