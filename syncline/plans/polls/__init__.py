"""Jobs that analyse the poll history: fetched content, content changes and fetch failures."""
