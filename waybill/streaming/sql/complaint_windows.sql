SELECT window_start, count(*) AS reviews, count(score) AS scored_reviews, count(*) FILTER (score <= 2) AS complaints,
       round(10000 * complaints / nullif(scored_reviews, 0)) / 10000 AS complaint_rate
FROM (SELECT CAST(answered_ts AS DATE) - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start, score
      FROM (SELECT DISTINCT review_id, order_id, score,
                   TRY_CAST(regexp_extract(review_answer_timestamp, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$')
                            AS TIMESTAMP) AS answered_ts
            FROM scored_reviews)
      WHERE answered_ts IS NOT NULL)
GROUP BY window_start
