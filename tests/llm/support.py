"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "  padded \r\n on\tall  sides \n",
    "no\u00a0break\u2003here \x1c\x85 ÉCOLE İstanbul école",
    "😀 emoji 😀😀 漢字かな \x00 nul \U0010ffff",
]
_SYLLABLES = str.maketrans(
    dict(zip(string.digits, "ba ke di mo lu ra se fi no gu".split()))
)


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random text from a skewed word distribution that is the same for all seeds."""
    rng = random.Random(seed)
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(map(str, word_ids)).translate(_SYLLABLES)


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words_of(text: str | None) -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )


def documents(
    spark: SparkSession, texts: list[str | None], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of documents from a single source, with sequential IDs starting at 0."""
    return make_df(
        spark,
        [(doc_id, text, "web") for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    ).repartition(num_partitions)


def with_conflicting_columns(docs: DataFrame, *column_names: str) -> DataFrame:
    """Add string columns, each holding its own name, to test for column name collisions."""
    return docs.withColumns({name: lit(name) for name in column_names})


def by_id(result: DataFrame) -> list:
    """Collect the rows sorted by `doc_id`, nulls last."""
    return sorted(result.collect(), key=lambda row: (row.doc_id is None, row.doc_id))


def uses_python_workers(result: DataFrame) -> bool:
    """Return whether the physical plan runs Python code on the executors."""
    return bool(
        re.search(
            "EvalPython|InArrow|InPandas",
            result._jdf.queryExecution().executedPlan().toString(),
        )
    )
