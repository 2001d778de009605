"""Operators that turn a text corpus into LLM training data. The rest of the package does not depend on them."""
