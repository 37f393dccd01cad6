"""Small synthetic test corpora and pure-Python reference tokenizers."""

import random
import re
import string

from tests.support import table

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Synthetic texts with the characters most likely to break byte-level code.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "\x00",
    "nul\x00inside and\x1cseparators\x1f \x85 too",
    "tabs\tand\x0bfeeds\x0cand\r\nreturns  \n ",
    "ÀÉÎ İstanbul ſ K straße ÆON",
    "日本語のテキスト　全角 😀😀 é  no break ",
    "it's we'll 'll ''s I'M don't 're'd 's",
    "<|endoftext|> spelled out<|endoftext|>",
    "12 ½ ٣ 3.14 x2 !!! ... -",
    "z" * 5000,
]


def blank_separated(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def alphanumeric(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def random_words(rng: random.Random, count: int) -> list[str]:
    syllables = [
        "ta",
        "ri",
        "on",
        "ble",
        "st",
        "é",
        "ung",
        "ka",
        "mo",
        "ñe",
        "sh",
        "ve",
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def random_prose(rng: random.Random, num_sentences: int) -> str:
    lengths = (rng.randint(4, 16) for _ in range(num_sentences))
    return " ".join(" ".join(random_words(rng, n)).capitalize() + "." for n in lengths)


def documents(spark, texts, num_partitions: int = 2):
    """Create a documents DataFrame from `texts`, with sequential IDs starting at 0."""
    return make_documents_from_rows(spark, enumerate(texts), num_partitions)


def make_documents_from_rows(spark, rows, num_partitions: int = 2):
    return table(spark, "doc_id long, text string", rows).repartition(num_partitions)


def collect_sorted(df, key: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: (row[key] is None, row[key]))
