"""DataFrame transformations that turn sales lines into full-year estimates.

Per-series and per-class transformations accept `span`: additional grouping columns, such as the
year. All groups are estimated independently in a single pass.
"""
