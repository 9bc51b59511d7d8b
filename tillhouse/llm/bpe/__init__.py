"""Byte-level BPE. `codec` defines the Spark jobs; the other modules implement per-task logic."""
