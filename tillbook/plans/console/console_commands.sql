SELECT * EXCLUDE (end_reason, lines_left) FROM {console_turns} WHERE op IS NOT NULL
