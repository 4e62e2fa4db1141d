"""Operators that prepare text corpora: tokens, quality, copies, archives."""
