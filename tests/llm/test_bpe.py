import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortkit.llm.bpe import (
    TOKEN_ID_DTYPE,
    ByteLevelBpe,
    decode,
    encode,
    build_word_table,
)
from cohortkit.llm.jobs import round_trip
from cohortkit.sources.literals import create_literal_df
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.making import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_adversarial_texts,
    generate_random_text,
)


@pytest.fixture(scope="module")
def bpe():
    return ByteLevelBpe.from_file(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def pack_token_ids(ids):
    return np.array(ids, TOKEN_ID_DTYPE).tobytes()


@pytest.mark.parametrize("broadcast_bytes", [0, 5000, 1 << 24])
def test_encode_matches_reference_tokenizer_at_any_broadcast_limit(
    spark, bpe, broadcast_bytes
):
    rng = random.Random(0)
    texts = [
        *generate_adversarial_texts(rng, 1500),
        generate_random_text(rng, 50_000),
        "z" * 20_000,
    ]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (1, texts[1]),
        (1, "same id"),
        (None, "no id"),
    ]
    tokenizer = bpe.load()
    expected = [
        (doc_id, pack_token_ids(tokenizer.encode(text or "").ids))
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(
        encode(make_documents_df(spark, rows), bpe, broadcast_bytes)
    ) == sort_rows(expected)


def test_word_table_counts_occurrences_per_distinct_word(spark, bpe):
    word_table = build_word_table(
        make_documents_df(spark, [(1, "to be, or not to be"), (2, "to be")]), bpe
    )
    counts = dict(word_table.select("word", "occurrences").collect())
    assert counts == {"to": 2, " be": 3, ",": 1, " or": 1, " not": 1, " to": 1}


def test_decode_matches_reference_tokenizer(spark, bpe):
    rng = random.Random(1)
    id_lists = [
        [],
        [*range(50_257)],
        [60_000, 50_256],
        *(rng.choices(range(300), k=9) for _ in range(300)),
    ]
    df = create_literal_df(
        spark, [*((pack_token_ids(ids),) for ids in id_lists), (None,)], "ids binary"
    )
    decoded = [
        text for (text,) in df.select(decode(spark, F.col("ids"), bpe)).collect()
    ]
    assert decoded == [
        *bpe.load().decode_batch(id_lists, skip_special_tokens=False),
        "",
    ]


def test_round_trip_preserves_text(spark):
    def digest(data):
        return hashlib.sha256(data).hexdigest()

    result = round_trip(make_documents_df(spark, [(1, "Hello world"), (2, None)])).drop(
        "token_ids"
    )
    assert collect_sorted_rows(result) == [
        (1, 2, digest(pack_token_ids([15496, 995])), digest(b"Hello world")),
        (2, 0, digest(b""), digest(b"")),
    ]


def test_encode_handles_empty_input(spark, bpe):
    assert encode(make_documents_df(spark, []), bpe).isEmpty()


def test_rejects_tokenizer_with_normalizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        ByteLevelBpe.from_file(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
