SELECT * FROM clean_customers
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY customer_unique_id NULLS LAST, city NULLS LAST, state NULLS LAST
) = 1
