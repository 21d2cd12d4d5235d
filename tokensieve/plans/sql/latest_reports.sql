-- Each pool's latest holder report.
FROM holder_reports
QUALIFY row_number() OVER (PARTITION BY address ORDER BY reported_ts DESC, report_id DESC) = 1
