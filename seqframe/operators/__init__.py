"""DataFrame-to-DataFrame operators of the sequence pipeline."""
