"""Readers and writers for input tables, exported service responses, snapshots and versioned outputs."""
