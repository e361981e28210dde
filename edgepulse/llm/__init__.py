"""Operators for preparing text corpora that train language models.

Each module holds one operator: token counting over flat token files, toxicity
and quality classifiers, adaptive quality rules, source mixing, near-duplicate
and repeated-passage removal, packing, and language-model scoring. ``queries``
applies each of them to a folder of tables.
"""
