SELECT error_reason, count(*) AS line_count FROM error_quarantine GROUP BY error_reason
