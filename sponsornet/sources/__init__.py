"""Readers and writers for the job's inputs and outputs."""

from sponsornet.sources.tables import Inputs, load_inputs, read_table

__all__ = ["Inputs", "load_inputs", "read_table"]
