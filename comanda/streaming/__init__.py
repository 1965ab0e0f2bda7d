"""Structured Streaming jobs: event routing, order status, queue log and
order lifecycles, each restartable from its checkpoint."""
