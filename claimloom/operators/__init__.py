"""DataFrame transformations for claims data.

The data can be heavily skewed: one person, facility or key may account for a third of all rows. The
operators therefore follow two rules. First, rows are reduced to one per person and day, with
map-side aggregation, before any per-person window or array, so group size is bounded by the number
of days. Second, raw rows are joined to per-person tables only through ``skew.join_lookup``, which
lets Spark split skewed partitions.
"""
