"""End-to-end queries and jobs over a folder of tables.

Each query is a function ``(spark, tables_dir) -> DataFrame`` that reads the
Parquet tables it needs from ``tables_dir`` (``tweets``, ``tweet_lines``,
``result_cells``), applies the operators with the parameters of the
corresponding analytics report, and returns a lazy DataFrame.  Jobs also
write their results under the session's store folder (see
``postlens.storage``) and return what they wrote.
"""
