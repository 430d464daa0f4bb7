"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its general interface, and a thin query
``name(spark, folder)`` that applies it to the whole table it is meant for.
"""
