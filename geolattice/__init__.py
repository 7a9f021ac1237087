"""geolattice: spatial analytics on Spark DataFrames.

Geometries are plain Spark structs (see :mod:`geolattice.functions.geometry`); readers
turn landing files into geometry tables, operators filter, join, aggregate and lay
them out, and the jobs in :mod:`geolattice.plans` compose them into the check-in
analytics of a location service. Everything runs as DataFrame and SQL operations.
"""

__version__ = "0.1.0"
