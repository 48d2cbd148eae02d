"""Reports that query a :class:`closebell.Warehouse` and return a DataFrame.

Unless a report states otherwise, facts are not deduplicated, aggregates ignore nulls, standard deviations use the
sample formula, results are rounded once (half away from zero), and rankings sort nulls first.
"""
