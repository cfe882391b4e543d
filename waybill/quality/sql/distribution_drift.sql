SELECT measure, month, CAST(sum(later) AS BIGINT) AS month_rows, CAST(sum(earlier) AS BIGINT) AS previous_rows,
       sum((p - q) * ln(p / q)) AS stability_index,
       stability_index > 0.25 + count(*) / month_rows + count(*) / previous_rows AS has_shifted
FROM (SELECT measure, month, count(*) FILTER (is_own) AS later, count(*) FILTER (NOT is_own) AS earlier,
             (2 * later + 1) / sum(2 * later + 1) OVER (PARTITION BY measure, month) AS p,
             (2 * earlier + 1) / sum(2 * earlier + 1) OVER (PARTITION BY measure, month) AS q
      FROM (SELECT measure, month, bin, true AS is_own FROM binned_item_measures
            UNION ALL
            SELECT measure, CAST(month + INTERVAL 1 MONTH AS DATE), bin, false FROM binned_item_measures)
      GROUP BY measure, month, bin)
GROUP BY measure, month
HAVING month_rows > 0 AND previous_rows > 0
