"""Synthetic documents for the corpus tests. No text, address or number in them is real."""

import random

from pyspark.sql import functions as F

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = "key data row ids cell tile root item first label fingerprint anchor position".split()


def words(n_words, seed):
    rng = random.Random(seed)
    syllables = "ka to mi ré su no be la fi ño dro ush".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def prose(n_words, seed):
    """Generate sentences and paragraphs of synthetic words."""
    rng = random.Random(seed)
    separators = rng.choices(
        [" ", ", ", ". ", ".\n", ".\n\n"], [80, 8, 8, 3, 1], k=n_words
    )
    return "".join(
        word + sep for word, sep in zip(words(n_words, seed), separators)
    ).strip()


def documents(spark, rows):
    """Build a multi-partition (doc_id, text) DataFrame, plus columns with conflicting names."""
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def make_edge_case_rows(first_id=9000, long_words=40_000):
    """Return rows with null, empty and very long texts, null and duplicate ids, and a duplicate row."""
    duplicate_row = (first_id + 5, prose(120, "repeated"))
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \t\n"),
        (first_id + 3, prose(long_words, "long")),
        (first_id + 4, "ÉCOLE İx 世界😀 a\u00a0b \x00 <|endoftext|> it's"),
        duplicate_row,
        duplicate_row,
        (first_id + 5, prose(90, "same id")),
        (None, prose(80, "no id")),
        (None, None),
        (-(2**62), "x"),
    ]
