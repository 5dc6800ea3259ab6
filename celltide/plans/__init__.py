"""Scalable query plans for operations where the standard DataFrame API would process an unbounded group in one task."""
