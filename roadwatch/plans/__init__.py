"""Whole jobs and the named queries over a data folder."""
