"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from pledgelake.schemas import schema
from pledgelake.sources.tables import create_local_df

DOCUMENT_SCHEMA = schema(
    doc_id=LongType(), text=StringType(), lang=StringType(), source=StringType()
)
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "key",
        "range",
        "place",
        "content",
        "border",
        "origin",
        "count",
        "group",
        "document",
        "fingerprint",
    ),
    *(
        "score",
        "label",
        "quality",
        "toxic",
        "ids",
        "partition",
        "n_tokens",
        "domain",
        "epoch",
        "lines",
        "a.b c",
    ),
)
PYTHON_OPERATOR_PATTERN = re.compile("Python|Pandas|Arrow")


def prose(seed: int, words: int, line_words: int = 12) -> str:
    """Generate sentences of synthetic words mixed with frequent stop words."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "sta",
        "vu",
        "ér",
        "thi",
        "no",
        "pe",
        "dra",
        "gu",
    ]

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(["the", "of", "and", "to", "a", "in"])
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    lines = []
    while words > 0:
        length = min(words, rng.randint(line_words // 2, 2 * line_words))
        lines.append(
            " ".join(generate_word() for _ in range(length)).capitalize() + "."
        )
        words -= length
    return "\n".join(lines)


def junk(seed: int, words: int) -> str:
    """Generate low-quality text that is uppercased, repetitive or pipe-delimited, depending on the seed."""
    clean_words = prose(seed, words).split()
    uppercased = " ".join(f"{word.upper()}!!" for word in clean_words)
    repetitive = " ".join(sorted(clean_words[:3] * (words // 3)))
    return (uppercased, repetitive, " | ".join(clean_words))[seed % 3]


def make_labels(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a labels DataFrame from ``(doc_id, quality, toxic)`` rows."""
    return create_local_df(
        spark,
        rows,
        schema(doc_id=LongType(), quality=IntegerType(), toxic=IntegerType()),
    )


def make_documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` rows with optional language and source."""
    padded = [(*row, None, None)[:4] for row in rows]
    return create_local_df(spark, padded, DOCUMENT_SCHEMA).coalesce(partitions)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add the ``CONFLICTING_COLUMNS``, each with its own name as a literal value."""
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def id_sort_key(doc_id: int | None) -> tuple:
    """Return a sort key matching the operators' ID ordering: ascending, nulls last."""
    return doc_id is None, doc_id


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "src0"),
    (3, " \t\r\n\x0b\x0c", "en", None),
    (4, "word", None, "src1"),
    (5, "Two WORDS", "fr", "src1"),
    (6, "two words", "fr", "src7"),
    (7, "École İi ΣΑΣ é ไทย 😀\x00 <|endoftext|>it's\x1c1", "de", "src0"),
    (8, "école İi ΣΑΣ é ไทย 😀\x00 <|endoftext|>it's\x1c1", "de", "src0"),
    (9, prose(1, 70_000), "en", "src0"),
    (10, "x" * 30_000, "en", "src0"),
    *[(11, prose(2, 80), "es", "src2")] * 3,
    (12, prose(3, 80), "en", "src3"),
    (12, prose(4, 80), "en", "src3"),
    (None, prose(2, 80), "es", "src2"),
    (None, prose(5, 60), "en", "src0"),
    (None, None, None, None),
    (-(2**63), prose(6, 50), "en", "src0"),
    (2**63 - 1, prose(6, 50), "en", "src0"),
]
