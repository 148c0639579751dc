"""Bulk sale entry: validating, quoting and registering sale form requests, and exporting sales."""
