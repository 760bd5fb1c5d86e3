"""Jobs that process the panels' user listings and the account table."""
