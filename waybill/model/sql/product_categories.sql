SELECT product_id, min(category) AS category FROM clean_products GROUP BY product_id
