"""Operators that prepare text for training language models.

Every operator takes DataFrames of documents or web pages and returns
DataFrames; the modules do not depend on each other beyond the helpers in
``common`` and ``components``.
"""
