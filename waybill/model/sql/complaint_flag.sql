SELECT order_id, review_score_min, is_complaint FROM fact_orders
