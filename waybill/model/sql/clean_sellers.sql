SELECT seller_id, seller_city AS city, upper(seller_state) AS state FROM raw_sellers
