SELECT customer_id, min(state) AS state, min(customer_unique_id) AS buyer FROM clean_customers GROUP BY customer_id
