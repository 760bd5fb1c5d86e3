"""Models trained on the poll history to prioritise and schedule polls."""
