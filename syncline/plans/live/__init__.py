"""Jobs that call live panels and a remote document store."""
