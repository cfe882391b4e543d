SELECT *, week_start BETWEEN DATE '2017-01-01' AND DATE '2018-08-31' AS is_analysis_period
FROM weekly_customer_kpis
FULL JOIN weekly_supplier_kpis USING (week_start)
