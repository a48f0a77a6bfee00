"""DataFrame-to-DataFrame transformations.

The data may be heavily skewed on any area, release, label or key. Window functions therefore run only over
partitions that a map-side aggregation has reduced to a size bounded by the calendar or an explicit list. For
other groups, ``joins`` salts hot keys to spread them across tasks and ``ordering`` numbers rows in parallel.
"""
