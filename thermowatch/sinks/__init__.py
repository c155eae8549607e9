"""Idempotent writers: alert logs, outbox, history archive, delivery tables."""
