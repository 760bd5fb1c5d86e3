SELECT origin, line_no, logged_at, level, event, detail FROM log_events
