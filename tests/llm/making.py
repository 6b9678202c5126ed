"""Builders for small document tables. All test text is synthetic, including the toxic examples."""

import random
import re
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.sources.literals import create_literal_df

# The operators' internal and output column names, added to inputs to test for name collisions.
CONFLICTING_COLUMN_NAMES = (
    "key row copy first lead words word at width count score predicted fingerprint component_id"
    " measures lines kept lang_pred toxic token_ids ranks rare position source part offset tokens"
    " similarity terms best pattern place conversation prefix row_no n_chars"
).split()

EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \n\t "),
    (None, None),
    (904, "!?"),
    (904, "!?"),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, followed by the conflicting columns."""
    return with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, text string")
    )


def generate_random_text(
    rng: random.Random,
    num_words: int,
    syllables: str = "ba be ko ku li lo ma mi ne no ra su",
) -> str:
    """Generate text of random words with one to four syllables each."""
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def collect_doc_ids(df: DataFrame) -> list:
    """Collect the ``doc_id`` of every row, sorted with nulls first."""
    return [row["doc_id"] for row in df.select("doc_id").orderBy("doc_id").collect()]


def generate_adversarial_texts(rng: random.Random, count: int) -> list[str]:
    """Generate deliberately garbled texts from fragments that tokenizers often split differently."""
    fragments = [
        *" \n\t\r\x0b\x1c\x85\xa0\u180e\u2003\u2028\u200b\u3000\ufeff\x00",
        *".,;:!?'-|<1٣²éß字😀\u0301\U0001e4d0",
        *("  ", " ", " ", "word", "It", "'s", "'ll", "42", "<|endoftext|>"),
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(count)]


def to_signed_int64(value: int) -> int:
    """Reinterpret an unsigned 64-bit integer as a signed Spark long."""
    return value - (value >> 63 << 64)


def hamming_distance(left: int, right: int) -> int:
    """Return the number of bits that differ between two 64-bit integers."""
    return ((left ^ right) % 2**64).bit_count()


def count_text_shuffles(df: DataFrame, column_pattern: str) -> int:
    """Count the shuffles in the physical plan with an input column matching ``column_pattern``."""
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    return len(
        re.findall(rf"\) Exchange\nInput .*\b(?:{column_pattern})#", plan.getvalue())
    )
