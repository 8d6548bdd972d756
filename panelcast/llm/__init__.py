"""Preparation of text corpora for language-model training.

Each module holds one operator on Spark DataFrames: web archives, main-text
extraction, quality rules and a quality classifier, exact, near and line
deduplication, mixing of sources, token files and sequence packing.
``jobs`` applies them to the tables ``documents`` and ``pages`` of a folder.
"""
