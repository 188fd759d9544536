"""Operators that prepare text corpora for language-model training.

Each module holds one operator and the job that applies it to a tables folder:
web archives, main-text extraction, quality and toxicity scores, exact and
near-duplicate removal, repeated passages, source mixing, sequence packing and
nearest-neighbour search.
"""
