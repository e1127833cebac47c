"""dockflow: bike-share availability analytics on Spark.

Raw station feeds of several provider formats and the national commune list are
normalised into daily snapshot tables, merged into a star schema (station and
city dimensions, a daily availability fact) and reported on, all as DataFrame
jobs that scale with networks, stations and years of history.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
