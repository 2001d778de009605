"""Synthetic documents for testing the text operators."""

import random

from pyspark.sql import functions as F

from tallyray.runtime import create_local_df

# Internal and output column names used by the operators. Any of them may also appear in a caller's DataFrame.
CONFLICTING_COLUMNS = (
    "key Node root text_hash fields spans matches licenses score features row prediction depleted clean_text n_words "
    "repeated_spans class_id bucket piece draw n_tokens counts"
).split()

# Null and duplicate ids, a duplicate row, and texts that are null, empty, blank or without letters.
EDGE_CASE_DOCS = [
    (-1, None),
    (-2, ""),
    (-3, " \n\t"),
    (None, "no id here"),
    (-4, "twice"),
    (-4, "twice"),
    (-4, "12 + 3 = 15 🙂"),
]


def random_words(seed, count, alphabet="abcdefghijklmnopqrstuvwxyzéß") -> list[str]:
    """Generate random words so that texts from different seeds share no word sequences."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def replace_words(words, positions, prefix="changed") -> str:
    """Join the words into a text, replacing those at ``positions`` with ``prefix`` followed by the index."""
    return " ".join(
        f"{prefix}{i}" if i in positions else word for i, word in enumerate(words)
    )


def documents(spark, rows, extra_schema=""):
    """Create a DataFrame with ``doc_id``, ``text``, any ``extra_schema`` columns and ``CONFLICTING_COLUMNS``."""
    df = create_local_df(spark, rows, f"doc_id bigint, text string{extra_schema}")
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))
