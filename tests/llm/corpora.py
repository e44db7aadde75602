"""Small synthetic corpora for tests."""

import re
from random import Random

import pyarrow as pa

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})

# Column names that the operators use internally.
CLASHING_NAMES = (
    "row key size count draw group copies kept fingerprint runs start length shard score matches "
    "n_words clean_text statistics target col"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def generate_prose(seed, words=60, lines=1):
    """Generate sentences of random words, determined by `seed`."""
    rng = Random(seed)

    def generate_word():
        return "".join(rng.choices("abcdefghilmnoprstuvé", k=rng.randint(2, 8)))

    return "\n".join(
        " ".join(generate_word() for _ in range(words)) + "." for _ in range(lines)
    )


def documents(spark, rows):
    """Build a DataFrame from (id, text, source) tuples, or from texts with their index as id."""
    tuples = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in tuples], SCHEMA
    )
    return spark.createDataFrame(table)


EDGE_CASE_ROWS = [
    (1, None, None),
    (2, "", "a"),
    (3, " \t\n\x0b\x0c\r ", "a"),
    (4, "One", ""),
    (5, "  TWO\x0bWörds ", "b"),
    (6, "no break ÉCOLE 😀 x \x00 \x1c\x85 a|b #1", "b"),
    (7, generate_prose(7, lines=4), "b"),
    (7, generate_prose(7, lines=4), "b"),
    (7, generate_prose(8), "b"),
    (None, generate_prose(9), "a"),
    (None, None, None),
    (-(2**63), generate_prose(10), "c"),
    (2**63 - 1, generate_prose(11, words=300, lines=100), "c"),
]
