"""Operators for building language-model training sets at corpus scale.

Each module holds one operator with a general interface; :mod:`queries` applies
them to the ``documents``, ``pages`` and ``embeddings`` tables.  Nothing else in
the library imports this subpackage.
"""
