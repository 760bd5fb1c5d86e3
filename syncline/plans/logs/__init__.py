"""Jobs that analyse the servers' service logs."""
