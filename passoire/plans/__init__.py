"""Jobs: each reads the project tables from a source folder and returns a result.

Every public job takes ``(spark, source_dir)`` plus optional parameters.
"""
