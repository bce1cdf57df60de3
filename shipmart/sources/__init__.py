"""Readers and writers: export files, validation, landing copies, raw and published tables."""
