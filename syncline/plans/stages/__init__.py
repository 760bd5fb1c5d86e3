"""Individual sync and endpoint stages, run over full tables to help debug a row's outcome."""
