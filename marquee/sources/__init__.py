"""Typed table scans, snapshot writers and request parsing."""
