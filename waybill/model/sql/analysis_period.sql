SELECT * FROM weekly_kpis WHERE is_analysis_period
