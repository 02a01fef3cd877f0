select row_number() over (order by full_date desc) as report_row, * from $daily_trade_summary
