"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its general interface and the query function that
applies it to a folder of tables. They share the session helpers of the package and
nothing in the rest of the package imports them.
"""
