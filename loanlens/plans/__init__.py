"""Business logic, implemented as DataFrame transformations.

Most are lazy and only build a query plan. Those that detect hot keys, or stage a result for
reuse, run those steps eagerly when called.
"""
