"""DataFrame-to-DataFrame operators over rating tables."""
