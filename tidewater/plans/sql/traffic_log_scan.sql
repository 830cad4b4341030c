SELECT line_id, value FROM traffic_lines
