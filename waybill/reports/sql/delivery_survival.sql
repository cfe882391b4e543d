SELECT month, days, at_risk, delivered, still_open,
       1 - product(1 - delivered / at_risk) OVER (PARTITION BY month ORDER BY days) AS delivered_share
FROM (SELECT month, days, count(*) FILTER (has_arrived) AS delivered, count(*) - delivered AS still_open,
             CAST(sum(count(*)) OVER (PARTITION BY month ORDER BY days DESC) AS BIGINT) AS at_risk
      FROM (SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS month,
                   delivered_date <= DATE '2018-09-16' AS has_arrived,
                   CAST(least(delivered_date, DATE '2018-09-16') - purchase_date AS INTEGER) AS days
            FROM fact_orders
            WHERE purchase_date <= DATE '2018-09-16' AND is_canceled IS DISTINCT FROM 1
              AND if(delivered_date IS NULL, is_delivered IS DISTINCT FROM 1, lead_time_days IS NOT NULL))
      GROUP BY month, days)
