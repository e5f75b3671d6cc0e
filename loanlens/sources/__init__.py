"""Readers for stored tables and for landed files, responses and feeds."""
