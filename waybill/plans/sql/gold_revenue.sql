SELECT table_name, row_count, CAST(revenue AS DECIMAL(22, 2)) AS revenue_eur
FROM (SELECT 'gold_fact_orders', count(*), sum(order_value_eur) FROM fact_orders
      UNION ALL SELECT 'gold_fact_order_items', count(*), sum(price_eur) FROM fact_order_items
      UNION ALL SELECT 'gold_weekly_kpis', count(*), sum(revenue_eur) FROM weekly_kpis
      UNION ALL SELECT 'gold_supplier_scorecard', count(*), sum(revenue_eur) FROM supplier_scorecard
) tables(table_name, row_count, revenue)
