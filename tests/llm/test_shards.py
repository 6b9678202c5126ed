import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortkit.llm.feistel import FeistelPermutation
from cohortkit.llm.ranks import RankEncoder, read_ranks
from cohortkit.llm.shards import read_sequences, read_shard_index, write_shards
from cohortkit.session import session_settings
from tests.llm.making import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_adversarial_texts,
    generate_random_text,
)

EOS_TOKEN_ID = 50_256
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@settings(deadline=None)
@given(st.integers(1, 5000), st.text(max_size=5))
def test_feistel_permutation_is_bijective(size, key):
    assert sorted(FeistelPermutation(size, key)(np.arange(size))) == list(range(size))


def test_different_keys_produce_uncorrelated_permutations():
    indices = np.arange(20_000)
    permuted_a, permuted_b = (
        FeistelPermutation(len(indices), key)(indices) for key in ("a", "b")
    )
    correlations = np.corrcoef(
        [indices, permuted_a, permuted_b, np.roll(permuted_a, 1)]
    ) - np.eye(4)
    assert np.abs(correlations).max() < 0.03
    assert FeistelPermutation(10**15, "a")(np.array([10**15 - 1]))[0] < 10**15
    with pytest.raises(ValueError):
        FeistelPermutation(5, "a")(np.array([5]))


def test_shards_store_token_stream_in_slot_order_regardless_of_partitioning(
    spark, ranks, tmp_path
):
    rng = random.Random(0)
    rows = [
        *enumerate(
            [*generate_adversarial_texts(rng, 500), generate_random_text(rng, 5000)]
        ),
        *EDGE_CASE_ROWS,
    ]
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    sorted_rows = sorted(rows, key=lambda row: -1 if row[0] is None else row[0])
    tokens = [
        token
        for _, text in sorted_rows
        for token in [*encoding.encode_ordinary(text or ""), EOS_TOKEN_ID]
    ]
    sequences = np.reshape(tokens + [EOS_TOKEN_ID] * (-len(tokens) % 64), (-1, 64))

    output_dir = str(tmp_path / "a b")
    repartitioned_dir = str(tmp_path / "again")
    layout = write_shards(
        make_documents_df(spark, rows), output_dir, ranks, "k", 64, shard_sequences=50
    )
    expected_sequences = sequences[
        np.argsort(FeistelPermutation(len(sequences), "k")(np.arange(len(sequences))))
    ]
    assert (layout.total_tokens, layout.token_bytes) == (
        len(tokens),
        2,
    ) and layout.shards > 3
    for start in (0, 77, 100, layout.sequences + 5):
        assert [
            list(row) for row in read_sequences(output_dir, start)
        ] == expected_sequences[start:].tolist()

    index_rows = read_shard_index(spark, output_dir).orderBy("slot").collect()
    assert [(row["shard"], row["byte_offset"]) for row in index_rows] == [
        (slot // 50, slot % 50 * 128) for slot in range(layout.sequences)
    ]
    assert sum(row["n_tokens"] for row in index_rows) == len(tokens)
    assert (
        index_rows[9]["sha256"]
        == hashlib.sha256(expected_sequences[9].astype("<u2").tobytes()).hexdigest()
    )

    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_shards(
            make_documents_df(spark, rows[::-1]).repartition(3),
            repartitioned_dir,
            ranks,
            "k",
            64,
            50,
            waves=1,
        )
    assert np.array_equal(list(read_sequences(repartitioned_dir)), expected_sequences)


def test_encodes_empty_texts_and_long_whitespace_runs(ranks):
    encoder = RankEncoder(ranks, 2)
    assert encoder.encode([b"", b""]) == [b"", b""]
    token_ids = np.frombuffer(encoder.encode([b"\n" * 2_000_001 + b"x"])[0], "<u2")
    assert token_ids.tolist() == [ranks[b"\n\n"]] * 1_000_000 + [
        ranks[b"\n"],
        ranks[b"x"],
    ]


def test_large_vocabulary_uses_four_bytes_per_token(spark, tmp_path):
    ranks = {bytes([byte]): 70_000 + byte for byte in range(256)}
    write_shards(
        make_documents_df(spark, [(1, "a")]), str(tmp_path), ranks, sequence_tokens=3
    )
    assert [list(row) for row in read_sequences(str(tmp_path))] == [
        [70_097, 70_256, 70_256]
    ]


def test_empty_input_writes_no_shards_and_existing_output_is_rejected(
    spark, ranks, tmp_path
):
    assert write_shards(make_documents_df(spark, []), str(tmp_path), ranks).shards == 0
    assert (
        list(read_sequences(str(tmp_path))) == []
        and read_shard_index(spark, str(tmp_path)).isEmpty()
    )
    with pytest.raises(FileExistsError):
        write_shards(make_documents_df(spark, []), str(tmp_path), ranks)
