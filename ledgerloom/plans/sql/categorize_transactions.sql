SELECT line_id, category, rule_id FROM categorized_rows WHERE origin = 'line'
