"""History derived from successive loads: versions, changes, lineage and point-in-time snapshots.

Feeds are deduplicated to one row per id and load before windowing, so the number of loads bounds each window partition.
"""
