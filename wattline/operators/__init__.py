"""Analytics implemented as DataFrame transformations.

Most are lazy and only build a query plan. Those that sort a meter's readings first run one count
job to detect hot keys (skewed meters), and a few materialize an intermediate result in scratch
space.
"""
