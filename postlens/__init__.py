"""postlens: PySpark analytics over archives of social-media posts.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from Spark
SQL built-ins, so Catalyst prunes columns, pushes filters into the Parquet
scan and plans partial aggregation.  Only the writers in ``plans`` and
``streaming`` run actions.
"""

__version__ = "0.1.0"
