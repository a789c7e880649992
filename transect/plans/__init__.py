"""End-to-end survey jobs built from the operators and column functions."""
