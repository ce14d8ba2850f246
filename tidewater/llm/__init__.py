"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface, and the query that applies
it to a whole table: `query(spark, tables_dir) -> DataFrame`.
"""
