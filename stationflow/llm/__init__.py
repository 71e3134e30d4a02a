"""Operators that prepare text for language-model training.

Each module holds one operator as a function on DataFrames with any column
names, and a job ``job(spark, tables_dir)`` that applies it to a whole table.
"""
