"""Atomic file and table writers."""
