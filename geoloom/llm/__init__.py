"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames of documents, web pages or web
archive records; :mod:`geoloom.llm.jobs` runs them over stored tables.
"""
