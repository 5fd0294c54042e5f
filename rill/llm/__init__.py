"""Operators for preparing text corpora that language models train on.

Each module holds one operator with a general interface; ``rill.llm.queries``
applies them to the standard tables. Nothing else in ``rill`` imports this
package.
"""
