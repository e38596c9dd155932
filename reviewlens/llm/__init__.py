"""Operators for preparing training text at corpus scale.

Each module holds one operator over DataFrames: deduplication, near-duplicate
classes, repeated passages, language identification, license scans, token
counts, sequence packing, source mixing, nearest neighbours and web-archive
revisits. ``queries`` applies each of them to a folder of Parquet tables.
"""
