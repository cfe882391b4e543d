SELECT CASE WHEN days_late IS NULL THEN 'unknown' WHEN days_late >= 8 THEN '8+' WHEN days_late >= 4 THEN '4-7'
            WHEN days_late >= 1 THEN '1-3' ELSE 'on_time' END AS band,
       count(*) AS orders, count(is_complaint) AS reviewed_orders, count(*) FILTER (is_complaint = 1) AS complaints,
       round(10000 * sum(is_complaint) / count(is_complaint)) / 10000 AS complaint_rate,
       CAST(coalesce(sum(order_value_eur) FILTER (is_complaint = 1), 0) AS DECIMAL(22, 2)) AS complaint_value_eur,
       count(is_complaint) * (SELECT avg(is_complaint) FROM fact_orders WHERE days_late <= 0) AS expected_complaints
FROM fact_orders
GROUP BY band
