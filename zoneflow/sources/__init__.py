"""Readers of the staging zone (positional CSV) and of raw document collections."""
