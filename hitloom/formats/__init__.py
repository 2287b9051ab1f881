"""Serialization formats for requests: raw Avro, JSON and CSV.

Each format module exposes the same two functions, which work on batch and streaming DataFrames:

* ``encode()`` returns a column expression that serializes a row's eight request columns.
* ``decode(rows, payload, fields)`` adds ``error`` and the selected request columns to ``rows``.
  ``error`` is null for a valid payload. Otherwise it holds an error code and the fields are null.
"""
