"""Operators that prepare a text corpus for language-model training.

Every operator takes a DataFrame of documents and returns a DataFrame;
``queries`` applies each one to a whole ``documents`` table.
"""
