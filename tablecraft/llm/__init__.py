"""Operators that prepare text corpora for training language models.

Each operator has a module of its own; :mod:`tablecraft.llm.queries` applies them
to the tables of a corpus folder. Nothing outside this package imports it.
"""
