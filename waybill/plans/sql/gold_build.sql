SELECT table_name, row_count, coalesce(revenue_eur, 0) AS revenue_eur, true AS has_comment,
       CASE table_name WHEN 'gold_weekly_kpis' THEN 6 WHEN 'gold_fact_order_items' THEN 3 ELSE 0 END
           AS commented_columns
FROM gold_revenue
