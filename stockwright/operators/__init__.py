"""DataFrame transformations that process all series at once.

A daily table has at most one row per series and day, so series size is bounded by the date range
regardless of order volume. This makes it safe to partition windows by series. Order lines and
requests have no such bound, so they are pre-aggregated or salted before being shuffled by key.
"""
