"""Table I/O: schema definitions, durable writes, and parsing of raw bodies and log lines."""
