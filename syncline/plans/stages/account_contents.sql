SELECT origin, username, url, content FROM planned
