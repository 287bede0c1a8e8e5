"""Operators for preparing language-model training data: quality, safety, duplicates, mixing,
tokens, vector search, chat rendering and web archives.

Every operator takes and returns DataFrames; :mod:`searchlink.llm.jobs` applies each of them to
a folder of tables. Nothing outside this subpackage depends on it.
"""
