"""Reusable plan shapes: skew-safe numbering, prefix sums, ids, publishing."""
