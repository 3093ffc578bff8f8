"""Reusable table operators that the analyses compose."""
