"""Preparation of text corpora for training language models, as Spark jobs.

Each module holds one operator with a general interface; ``jobs`` applies them with
production settings to the tables of a source folder. Nothing else in the library
imports this package.
"""
