-- All amounts are whole cents until the end.
SELECT category, CAST(COLUMNS('_eur$') * 0.01 AS DECIMAL(22, 2))
FROM (SELECT category, sum(eur0 + credit0) AS base_eur, sum(if(n1 = 0, -eur0, 0)) AS discontinued_eur,
             sum(if(n0 = 0, eur1, 0)) AS introduced_eur,
             sum(if(n0 * n1 > 0, same_prices - eur0, 0)) AS volume_effect_eur,
             sum(if(n0 * n1 > 0, same_rates - same_prices, 0)) AS price_effect_eur,
             sum(if(n0 * n1 > 0, eur1 - same_rates, 0)) AS rate_effect_eur,
             sum(credit1 - credit0) AS credits_eur, sum(eur1 + credit1) AS current_eur
      FROM (SELECT category, count(*) FILTER (is_base AND is_sale) AS n0, count(*) FILTER (is_sale) - n0 AS n1,
                   sum(if(is_base, credit, 0)) AS credit0, sum(credit) - credit0 AS credit1,
                   sum(if(is_base, eur, 0)) AS eur0, sum(eur) - eur0 AS eur1,
                   sum(if(is_base, brl, 0)) AS brl0, sum(brl) - brl0 AS brl1,
                   (2 * eur0 * n1 + n0) // nullif(2 * n0, 0) AS same_prices,
                   (2 * eur0 * brl1 + brl0) // nullif(2 * brl0, 0) AS same_rates
            FROM (SELECT category, product_id, year(month) = 2017 AS is_base, price_brl > 0 AND price_eur >= 0 AS is_sale,
                         CAST(if(is_sale, price_eur, 0) * 100 AS BIGINT) AS eur,
                         CAST(if(is_sale, price_brl, 0) * 100 AS BIGINT) AS brl,
                         CAST(coalesce(price_eur, 0) * 100 AS BIGINT) - eur AS credit
                  FROM labelled_items
                  WHERE year(month) IN (2017, 2018) AND month(month) <= 8)
            GROUP BY category, product_id)
      GROUP BY category)
