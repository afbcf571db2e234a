"""Report and statistics operators: ``DataFrame -> DataFrame`` functions."""
