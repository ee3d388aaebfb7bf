"""Synthetic documents for tests."""

import random
import re
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use for their output or temporary columns.
CONFLICTING_COLUMN_NAMES = (
    "id key size kept score secrets licenses n_words n_lines position slot page link row keep "
    "text_hash keep_id component_id length offset piece target taken host blocks count"
).split()


class Document(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"
    n_chars: int | None = None


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def prose(seed: object, n_words: int, letters: str = "etaoinshr") -> str:
    """Generate seeded random words. Texts from different seeds have almost no overlap."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 7))) for _ in range(n_words)
    )


def make_documents(texts: list[str | None]) -> list[Document]:
    return [Document(doc_id, text) for doc_id, text in enumerate(texts)]


def add_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


EDGE_CASE_DOCS = [
    Document(1, None),
    Document(2, ""),
    Document(3, " \t\r\n\x0b\x0c"),
    Document(4, "one", None, None),
    Document(5, "ONE"),
    Document(6, "Ünï çödé 😀 \x00 \x1c 漢字 İ ẞ"),
    Document(7, prose("twice", 60)),
    Document(7, prose("twice", 60)),
    Document(8, prose("first of one id", 70), source=None),
    Document(8, prose("second of one id", 80)),
    Document(None, prose("twice", 60)),
    Document(None, None, None, None),
    Document(-(2**63), prose("long", 40_000), source="books"),
    Document(2**63 - 1, "again " * 30_000),
]
