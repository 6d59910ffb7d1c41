"""Readers with fixed schemas, and table writers with staged replacement."""
