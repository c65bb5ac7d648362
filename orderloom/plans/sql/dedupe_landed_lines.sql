SELECT DISTINCT object_key, line_no, line FROM feed_lines
