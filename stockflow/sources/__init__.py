"""Typed table scans, CSV exports and snapshots."""
