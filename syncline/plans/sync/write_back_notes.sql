SELECT origin, username, outcome, note FROM written_back
