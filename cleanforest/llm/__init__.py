"""Operators for preparing language-model training data.

Each module holds one operator with a general interface and the jobs that
apply it to the named tables of a folder: vector search, language and toxicity
models, near-duplicate detection, credential scanning, tokenization, source
mixing, chat formatting, quality filtering and sharding.
"""
