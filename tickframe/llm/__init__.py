"""Operators that prepare text and embedding corpora for language-model training.

Each module holds one operator as a ``DataFrame -> DataFrame`` function with
its own parameters. :mod:`tickframe.llm.jobs` applies the operators to the
tables of a folder.
"""
