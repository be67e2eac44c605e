"""Structured Streaming: message sources, landing tables, stateful views and the triggered loader."""
