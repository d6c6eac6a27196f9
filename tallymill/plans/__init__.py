"""Utilities for scalable Spark plans: size checks, skew handling and lineage truncation."""
