"""Spark jobs that prepare text for training language models.

Each module holds one operator and works on DataFrames: ``packing``,
``chat``, ``simhash``, ``secrets``, ``extraction``, ``repeats``, ``topk``,
``quality``, ``contamination``, ``archives``, ``alignment``, ``licences`` and
``manifest``.  ``queries`` applies each
operator to a folder of tables.  Nothing else in the library imports this
subpackage.
"""
