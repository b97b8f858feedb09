"""Operators for preparing text corpora for language-model training.

Each module holds one operator as a ``DataFrame -> DataFrame`` function;
``jobs`` holds the ready-made jobs over a data folder.
"""
