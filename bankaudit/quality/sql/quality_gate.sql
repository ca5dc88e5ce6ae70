SELECT * FROM ({{quality_report}}) WHERE violations > 0
