SELECT *, row_number() OVER ranking AS position,
       sum(late_handovers) OVER ranking / sum(late_handovers) OVER () AS cumulative_share,
       5 * (sum(late_handovers) OVER ranking - late_handovers) < 4 * sum(late_handovers) OVER () AS in_top_80
FROM (SELECT seller_id, count(*) FILTER (handover_on_time = 0) AS late_handovers,
             count(handover_on_time) AS measured_items,
             CAST(coalesce(sum(price_eur) FILTER (handover_on_time = 0), 0) AS DECIMAL(22, 2)) AS late_revenue_eur
      FROM fact_order_items
      WHERE seller_id IS NOT NULL
      GROUP BY seller_id
      HAVING late_handovers > 0)
WINDOW ranking AS (ORDER BY late_handovers DESC, seller_id)
