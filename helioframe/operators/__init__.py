"""DataFrame operators that process all sites at once.

Data can be heavily skewed toward one site, so no operator collects a site's readings or hourly rows in a single task.
Raw rows are pre-aggregated before a shuffle, or range-partitioned and salted (see `skew`). Window functions over a
site's hourly rows run per segment (see `segments`), and compute-heavy work runs per block (see `blocks`).
"""
