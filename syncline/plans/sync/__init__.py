"""Jobs to preview, run and resume sync passes, and to reset sync state."""
