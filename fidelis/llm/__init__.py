"""Preparing text corpora for language-model training: cleaning, deduplication, mixing and tokenising.

Each module holds one operator from DataFrames to DataFrames; :mod:`fidelis.llm.jobs` applies
them to the tables of a data folder.
"""
