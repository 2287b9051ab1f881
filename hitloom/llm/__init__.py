"""Text preprocessing for language model training: filtering, deduplication, mixing and tokenization.

A *documents* table has at least ``doc_id`` (bigint) and ``text`` columns. Unless an operator states
otherwise, null text is treated as empty, text is never truncated, empty input produces empty
output, and extra columns never affect the result, regardless of their names.
"""
