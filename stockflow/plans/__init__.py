"""Composite plans: nested documents, boards and review packs."""
