"""Incremental versions of the weekly jobs over an arriving order feed."""
