"""Structured Streaming versions of reports that must stay current while rows arrive."""
