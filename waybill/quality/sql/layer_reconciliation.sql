SELECT seller_id, count(*) AS raw_rows, CAST(coalesce(sum(price_brl), 0) AS DECIMAL(22, 2)) AS raw_brl,
       count(*) FILTER (fate = 'duplicate') AS duplicate_rows,
       CAST(coalesce(sum(price_brl) FILTER (fate = 'duplicate'), 0) AS DECIMAL(22, 2)) AS duplicate_brl,
       count(*) FILTER (fate = 'orphan') AS orphan_rows,
       CAST(coalesce(sum(price_brl) FILTER (fate = 'orphan'), 0) AS DECIMAL(22, 2)) AS orphan_brl,
       count(*) FILTER (fate = 'gold') AS gold_rows,
       CAST(coalesce(sum(price_brl) FILTER (fate = 'gold'), 0) AS DECIMAL(22, 2)) AS gold_brl,
       count(*) FILTER (unconverted) AS unconverted_rows,
       CAST(coalesce(sum(price_brl) FILTER (unconverted), 0) AS DECIMAL(22, 2)) AS unconverted_brl
FROM (SELECT seller_id, price_brl, 'duplicate' AS fate, false AS unconverted
      FROM (FROM safe_cast EXCEPT ALL FROM order_lines)
      UNION ALL SELECT seller_id, price_brl, 'orphan', false FROM order_lines ANTI JOIN clean_orders USING (order_id)
      UNION ALL SELECT seller_id, price_brl, 'gold', price_eur IS NULL FROM fact_order_items)
GROUP BY seller_id
