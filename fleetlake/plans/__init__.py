"""Jobs: each reads a folder of landed tables and returns a result DataFrame."""
