"""Relational building blocks: keyed updates, hot-key splitting, latest-per-key, numbering, sketches, comparison."""
