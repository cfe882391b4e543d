-- The quotient passes through a wide decimal so that half a cent rounds up, as it does on paper.
SELECT l.*, r.rate_per_eur AS fx_brl_per_eur,
       TRY_CAST(round(TRY_CAST(l.price_brl / nullif(r.rate_per_eur, 0) AS DECIMAL(30, 10)), 2) AS DECIMAL(12, 2))
           AS price_eur,
       TRY_CAST(round(TRY_CAST(l.freight_brl / nullif(r.rate_per_eur, 0) AS DECIMAL(30, 10)), 2) AS DECIMAL(12, 2))
           AS freight_eur
FROM order_lines l
LEFT JOIN clean_orders o ON l.order_id = o.order_id
LEFT JOIN fx_daily r ON r.rate_date = CAST(o.purchase_ts AS DATE)
