"""Readers for the raw inputs and writers for the job outputs."""

from adpulse.sources.tables import RawInputs, load_table

__all__ = ["RawInputs", "load_table"]
