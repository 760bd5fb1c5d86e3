"""Long-running streaming jobs that consume landed tables and incrementally update output tables.

Results are independent of batching, arrival order, duplicate rows and restarts. Late data is always
processed, so no watermarks are used.
"""
