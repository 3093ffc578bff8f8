"""Readers for raw log lines, rotated archives, JSON lines and SQL views."""
