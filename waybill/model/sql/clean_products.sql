SELECT product_id,
       coalesce(english, CASE product_category_name
                             WHEN 'pc_gamer' THEN 'pc_gamer'
                             WHEN 'portateis_cozinha_e_preparadores_de_alimentos'
                                 THEN 'portable_kitchen_and_food_preparers'
                             ELSE 'unknown' END) AS category,
       CAST(product_category_name IS NOT NULL AND english IS NULL AS INTEGER) AS category_not_translated,
       TRY_CAST(regexp_extract(product_weight_g, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) AS weight_g
FROM (
    SELECT p.*, (SELECT min(t.product_category_name_english) FROM raw_category_translation t
                 WHERE t.product_category_name = p.product_category_name) AS english
    FROM raw_products p
)
