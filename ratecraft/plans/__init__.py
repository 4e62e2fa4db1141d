"""Whole jobs and the named queries built on them."""
