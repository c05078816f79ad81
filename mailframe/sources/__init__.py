"""Storage and I/O: CSV exports, stored tables, atomic snapshots and scratch space."""
