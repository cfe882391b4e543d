SELECT customer_id, customer_unique_id, customer_city AS city, upper(customer_state) AS state FROM raw_customers
