"""Analytics over a warehouse or an export, implemented as DataFrame transformations.

Rows are aggregated before joins and window functions. Unpartitioned windows are only applied to
one row per day, hour or month, or to a top-k result.
"""
