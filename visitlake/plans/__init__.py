"""Whole jobs over a folder of tables, one function per named query.

Every job takes ``(spark, tables)`` where ``tables`` is a folder holding the
feed tables as ``<name>.parquet`` (see ``plans.tables``) and returns a
DataFrame.  Jobs that store tables write them below the session's
checkpoint folder (``visitlake.session.work_dir``) and return what they read
back.
"""
