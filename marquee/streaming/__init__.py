"""Structured Streaming jobs: the reservation stream (decisions, lapsed
holds, seat status feed) and the live sales totals."""
