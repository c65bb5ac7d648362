SELECT object_key, line_no, line, reject_reason FROM classified WHERE reject_reason IS NOT NULL
