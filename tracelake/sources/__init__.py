"""Declared schemas, table readers, skill folder I/O and incrementally updated tables."""
