SELECT test, CAST(wanted AS DOUBLE) AS expected, CAST(coalesce(found, 0) AS DOUBLE) AS actual,
       if(wanted = coalesce(found, 0), 'PASS', 'FAIL') AS result
FROM (SELECT table_name || unnest([' items', ' revenue EUR']) AS test, unnest([items, revenue]) AS found,
             unnest((SELECT [count(*), coalesce(sum(price_eur), 0)] FROM fact_order_items)) AS wanted
      FROM (SELECT 'gold_fact_orders', CAST(sum(item_count) AS BIGINT), sum(order_value_eur) FROM fact_orders
            UNION ALL SELECT 'gold_weekly_kpis', CAST(sum(order_items) AS BIGINT), sum(revenue_eur) FROM weekly_kpis
            UNION ALL
            SELECT 'gold_supplier_scorecard', CAST(sum(order_items) AS BIGINT), sum(revenue_eur) FROM supplier_scorecard
      ) totals(table_name, items, revenue))
