"""Batch jobs that read from and write to the given locations.

Each job returns its output, read back from storage, and raises if a read or write fails. Rows that
fail validation never fail the job; they are written to its quarantine table.
"""
