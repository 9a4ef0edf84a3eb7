"""Operators that prepare text and vectors for training language models.

Every module holds one operator as a function from DataFrames to DataFrames; ``queries``
applies each of them to a folder of tables. Intermediate tables are cut from their lineage
with ``checkpoint()`` in the shared folder (``spark.checkpoint.dir``), so a lost executor never
changes a decision already taken. Set ``spark.cleaner.referenceTracking.cleanCheckpoints`` to have
Spark remove those files when they are no longer used.
"""
