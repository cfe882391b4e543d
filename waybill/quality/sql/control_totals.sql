SELECT test, CAST(actual AS DECIMAL(18, 2)) AS actual
FROM (SELECT 'bronze_orders rows', CAST(count(*) AS DECIMAL(38, 2)) FROM raw_orders
      UNION ALL SELECT 'bronze_order_items rows', count(*) FROM raw_order_items
      UNION ALL SELECT 'bronze_order_reviews rows', count(*) FROM raw_order_reviews
      UNION ALL SELECT 'bronze_fx_rates days', count(*) FROM published_sales_rates
      UNION ALL SELECT 'gold_fact_orders rows', count(*) FROM fact_orders
      UNION ALL SELECT 'canceled orders', CAST(sum(is_canceled) AS BIGINT) FROM fact_orders
      UNION ALL SELECT 'late orders', count(*) FILTER (delivery_on_time = 0) FROM fact_orders
      UNION ALL
      SELECT 'customer OTD %', 0.01 * CAST(round(10000 * sum(delivery_on_time) / count(delivery_on_time)) AS INTEGER)
      FROM fact_orders
      UNION ALL SELECT 'gold_fact_order_items rows', count(*) FROM fact_order_items
      UNION ALL SELECT 'items without EUR price', count(*) FILTER (price_eur IS NULL) FROM fact_order_items
      UNION ALL SELECT 'revenue BRL', sum(price_brl) FROM fact_order_items
      UNION ALL SELECT 'revenue EUR', sum(price_eur) FROM fact_order_items
      UNION ALL SELECT 'late handovers', count(*) FILTER (handover_on_time = 0) FROM fact_order_items
      UNION ALL
      SELECT 'supplier OTD %', 0.01 * CAST(round(10000 * sum(handover_on_time) / count(handover_on_time)) AS INTEGER)
      FROM fact_order_items
      UNION ALL SELECT 'DQ checks (latest run)', count(*) FROM standard_checks
      UNION ALL SELECT 'DQ failed rows', CAST(sum(failed_rows) AS BIGINT) FROM standard_checks
      UNION ALL SELECT 'weekly KPI rows', count(*) FROM weekly_kpis
) totals(test, actual)
