"""Prepare text corpora for training language models: filter, deduplicate, count, format, shard and pack.

The operators take a DataFrame with an id column and a text column. Unless documented otherwise:

- null text is treated as an empty string, and empty input produces empty output;
- null is a valid id, and rows with the same id are distinguished by their text;
- an output column overwrites an input column of the same name, and other columns pass through unchanged.

The rest of the library does not depend on this package.
"""
