"""Training-data operators: deduplication, filtering, extraction, tokens, packing, search.

Each module holds one operator with its own interface over DataFrames;
``queries`` applies them to whole tables. Nothing outside this package
imports it.
"""
