SELECT * RENAME (mart AS report, kpi_date AS report_date) FROM {{stream_kpi_refresh}}
