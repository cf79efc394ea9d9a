"""Helpers for building small test corpora. All texts here are synthetic."""

import random
import re

import pyarrow.parquet as pq

from gaugeworks.llm.corpus import SCHEMAS
from gaugeworks.operators.batches import create_small_dataframe
from gaugeworks.sources.tables import table_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "x",
    "!!! ??? ...",
    "İstanbul ǅ ΣΊΣΥΦΟΣ ſ K 한국어 😀 no break\x00nul \x1f\x85 é",
    "w" * 70_000,
]


def generate_words(
    count, seed, syllables=("ba", "ko", "ri", "tu", "me", "sa", "lo", "ni", "de", "gu")
):
    """Generate a list of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def generate_sentence(count, seed):
    return " ".join(generate_words(count, seed))


def extract_alphabetic_tokens(text):
    return re.findall(r"[^\W\d_]+", (text or "").lower())


def table(spark, rows, schema):
    return create_small_dataframe(spark, rows, schema).repartition(3)


def documents(spark, texts):
    """Create a documents DataFrame from ``(doc_id, text)`` pairs, or from plain texts numbered from 0."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return table(spark, rows, "doc_id bigint, text string")


def write_corpus(spark, folder, **tables):
    """Write corpus tables as Parquet and return the directory path. Rows may omit trailing columns."""
    for name, rows in tables.items():
        table(spark, rows, SCHEMAS[name]).write.parquet(table_path(str(folder), name))
    return str(folder)


def read_sample_rows(data_dir, table_name):
    return [
        tuple(row.values())
        for row in pq.read_table(table_path(data_dir, table_name)).to_pylist()
    ]


# PRIVATE_KEYS maps text containing private keys to its expected redacted output. The key material is fake.
_BEGIN, _END = (f"-----{marker} TEST PRIVATE KEY-----" for marker in ("BEGIN", "END"))
_PEM_BODY = "\n".join(["bWFkZSB1cC9+/" * 4] * 2 + ["dGVzdA=="])
_PEM_HEADERS = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n"
PRIVATE_KEYS = {
    f'{{"pem": "{_BEGIN}\n{_PEM_BODY}\n{_END}\n"}}'.replace(
        "\n", "\\n"
    ): '{"pem": "[REDACTED]\\n"}',
    f'{{"pem": "{_BEGIN}\n{_PEM_BODY}"}}'.replace("\n", "\\n").replace(
        "/", "\\/"
    ): '{"pem": "[REDACTED]"}',
    f"mine:\n{_BEGIN}\n{_PEM_HEADERS}\n{_PEM_BODY}\n{_END}\nthanks": "mine:\n[REDACTED]\nthanks",
    f"{_BEGIN}\n{_PEM_HEADERS}\n{_PEM_BODY}\n\nThe rest was lost.": "[REDACTED]\n\nThe rest was lost.",
    f"> {_BEGIN}\n{_PEM_BODY}\nand so on".replace(
        "\n", "\r\n> "
    ): "> [REDACTED]\r\n> and so on",
    f"{_BEGIN}\n{_PEM_BODY}\n{_BEGIN}\n{_PEM_BODY}\n{_END}": "[REDACTED]\n[REDACTED]",
    f"It begins with {_BEGIN} and goes on.": "It begins with [REDACTED] and goes on.",
}
