"""Operators that prepare a text corpus for training language models.

Near-duplicate removal, repeated-passage removal, decontamination, privacy,
licence and language detection, packing and sharding.  Each module holds one
operator that takes and returns DataFrames; ``queries`` applies each of them
to a folder of landed tables.
"""
