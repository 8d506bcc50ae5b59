"""Typed scans of the landed tables, JSON feed flatteners and table sinks."""
