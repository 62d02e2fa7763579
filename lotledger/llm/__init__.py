"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface; :mod:`lotledger.llm.queries` applies
them to the stored tables with production parameters.  Nothing else in the library imports
this subpackage.
"""
