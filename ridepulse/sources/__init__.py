"""Readers: trip history, trip topic, metric store and object-store options."""
