"""Readers, writers and declared schemas of the feeds."""
