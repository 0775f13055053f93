"""Operators for preparing text corpora and embeddings as model training data.

Each module holds one operator: cleaning (toxicity, repeated lines, main text
of web pages, URL rules), near-duplicate search (documents, passages,
vectors), nearest neighbours, mixing sources and packing token sequences.
``jobs`` applies them to a folder of tables.
"""
