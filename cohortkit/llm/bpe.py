"""Byte-level BPE tokenization using a lookup table of the corpus's distinct words.

Merges never cross a word boundary, so a word's token ids do not depend on context. Spark splits the
texts, each distinct word is tokenized once, and the ids are joined back by position.

Word frequencies are heavily skewed, so the join is split in two. The most frequent words, up to a
byte budget, are broadcast. The rest, which include no hot keys, go through a shuffle join. The
cutoff affects performance but never the ids.

Token ids are a binary column of little-endian uint32 values, readable with ``np.frombuffer``.
"""

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortkit.llm.batches import (
    batch_udf,
    split_batches,
    concat_binary_by_row,
    flatten,
)
from cohortkit.llm.corpus import document_key, checkpoint_to_storage, text_or_empty

TOKEN_ID_DTYPE = np.dtype("<u4")
_SENTENCE_PUNCTUATION = ".,;:!?"
_LOOKUP_BATCH_BYTES = 12 << 20
_TABLE_ROW_BYTES = 16


@dataclass(frozen=True)
class ByteLevelBpe:
    """The JSON definition of a tokenizer with GPT-2-style pre-tokenization."""

    definition: str

    @classmethod
    def from_file(cls, path: str | Path) -> "ByteLevelBpe":
        """Read a ``tokenizers`` file, rejecting tokenizers whose ids depend on a word's context."""
        definition = Path(path).read_text("utf-8")
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        uses_gpt2_split = pre_tokenizer.get(
            "use_regex", True
        ) and not pre_tokenizer.get("add_prefix_space")
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or not uses_gpt2_split
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        for token in config["added_tokens"]:
            spans_words = any(
                c.isspace() or c in _SENTENCE_PUNCTUATION for c in token["content"]
            )
            if (
                spans_words
                or token["lstrip"]
                or token["rstrip"]
                or token["single_word"]
            ):
                raise ValueError(
                    f"The added token {token['content']!r} reaches across words"
                )
        return cls(definition)

    def load(self) -> Tokenizer:
        """Build the tokenizer with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def pieces(self) -> pa.BinaryArray:
        """Return each token's bytes, indexed by id, plus a final empty entry for unknown ids."""
        # The vocabulary maps visible Latin-1 bytes to themselves and the rest to U+0100 onwards.
        remapped_bytes = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        char_to_byte = {
            chr(byte): byte for byte in range(256) if byte not in remapped_bytes
        }
        char_to_byte |= {chr(256 + n): byte for n, byte in enumerate(remapped_bytes)}
        vocabulary = self.load().get_vocab()
        pieces = [b""] * (max(vocabulary.values()) + 2)
        for token, token_id in vocabulary.items():
            is_byte_encoded = char_to_byte.keys() >= set(token)
            pieces[token_id] = (
                bytes(map(char_to_byte.get, token))
                if is_byte_encoded
                else token.encode()
            )
        return pa.array(pieces, pa.binary())


def split_words(text: Column) -> Column:
    """Split text losslessly into words, each including its leading whitespace.

    Splits occur only where the tokenizer is guaranteed to split under any Unicode version: at the
    start of a whitespace run, and between a letter and sentence punctuation.
    """
    space = r"\p{IsWhite_Space}"
    letters = rf"\p{{L}}+(?=[ {_SENTENCE_PUNCTUATION}])"
    # The first alternative is a fast path for the most common case of the second.
    pattern = rf" {letters}|{space}*+(?:{letters}|\P{{IsWhite_Space}}+)|{space}+"
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def build_word_table(docs: DataFrame, bpe: ByteLevelBpe) -> DataFrame:
    """Return each distinct ``word`` in the corpus with its ``occurrences`` and ``token_ids``."""
    definition = docs.sparkSession.sparkContext.broadcast(bpe.definition)

    def encode_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # A task has one core, but by default the tokenizer starts a thread per core on the host.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = ByteLevelBpe(definition.value).load()
        for words in split_batches(batches):
            encodings = tokenizer.encode_batch_fast(
                words.to_pylist(), add_special_tokens=False
            )
            yield pa.array(
                [np.array(enc.ids, TOKEN_ID_DTYPE).tobytes() for enc in encodings],
                pa.binary(),
            )

    return (
        docs.select(F.explode(split_words(text_or_empty())).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("occurrences"))
        .withColumn("token_ids", F.arrow_udf(encode_words, "binary")("word"))
    )


def _frequent_word_filter(word_table: DataFrame, max_bytes: int) -> Column:
    """Return a predicate selecting the most frequent words that fit within ``max_bytes``."""
    bucket = F.floor(8 * F.log2("occurrences"))
    row_bytes = F.octet_length("word") + F.octet_length("token_ids") + _TABLE_ROW_BYTES
    remaining_bytes = max_bytes
    for bucket_id, bucket_bytes in sorted(
        word_table.groupBy(bucket).agg(F.sum(row_bytes)).collect(), reverse=True
    ):
        remaining_bytes -= bucket_bytes
        if remaining_bytes < 0:
            return bucket > bucket_id
    return F.lit(True)


def encode(
    docs: DataFrame, bpe: ByteLevelBpe, broadcast_bytes: int = 16 << 20
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` per input row, equivalent to tokenizing its full text.

    Special tokens are not added, but any that appear literally in the text are encoded. Null and
    empty texts produce no tokens. Duplicate rows and null or non-unique document ids are supported.
    """
    word_table = checkpoint_to_storage(build_word_table(docs, bpe))
    is_frequent = _frequent_word_filter(word_table, broadcast_bytes)
    frequent = word_table.where(is_frequent)
    ranked = frequent.toArrow().sort_by([("occurrences", "descending")])
    broadcast = docs.sparkSession.sparkContext.broadcast
    frequent_words = broadcast(ranked["word"].combine_chunks())
    frequent_ids = broadcast(ranked["token_ids"].combine_chunks())

    def rank_words(word_lists: pa.ListArray) -> pa.Array:
        """Encode each text as compressed word frequency ranks, halving its shuffle size."""
        ranks = pc.index_in(word_lists.flatten(), frequent_words.value).fill_null(0)
        rank_bytes = (
            ranks.to_numpy()
            .astype(TOKEN_ID_DTYPE)
            .view(np.uint8)
            .reshape(-1, TOKEN_ID_DTYPE.itemsize)
        )
        doc_ranks = np.split(
            rank_bytes, np.cumsum(word_lists.value_lengths().to_numpy())[:-1]
        )
        compressor = zstandard.ZstdCompressor(level=1)
        return pa.array(
            [compressor.compress(doc.T.tobytes()) for doc in doc_ranks], pa.binary()
        )

    def assemble_token_ids(rows: pa.StructArray) -> pa.Array:
        """Look up each text's token ids by word rank, filling in rare words by position."""
        decompressed = map(
            zstandard.ZstdDecompressor().decompress, rows.field("ranks").to_pylist()
        )
        rank_bytes = [
            np.frombuffer(buf, np.uint8).reshape(TOKEN_ID_DTYPE.itemsize, -1).T
            for buf in decompressed
        ]
        counts = list(map(len, rank_bytes))
        indices = (
            np.ascontiguousarray(np.concatenate(rank_bytes))
            .view(TOKEN_ID_DTYPE)
            .ravel()
        )
        rare, row_indices = flatten(rows.field("rare"))
        rare_positions = (
            np.cumsum([0, *counts])[row_indices] + rare.field("position").to_numpy()
        )
        indices[rare_positions] = len(frequent_ids.value) + np.arange(len(rare))
        all_ids = pa.concat_arrays([frequent_ids.value, rare.field("token_ids")])
        return concat_binary_by_row(all_ids, indices, counts)

    key = document_key(docs).alias("key")
    words = split_words(text_or_empty())
    rare_words = checkpoint_to_storage(
        docs.select(key, "text")
        .select("key", F.posexplode(words).alias("position", "word"))
        .join(F.broadcast(frequent.select("word")), "word", "left_anti")
        .join(word_table.where(~is_frequent).hint("merge"), "word")
        .groupBy("key")
        .agg(F.collect_set(F.struct("position", "token_ids")).alias("rare"))
    )
    rare = F.coalesce("rare", F.array())
    ranks = batch_udf(rank_words, "binary", _LOOKUP_BATCH_BYTES)(words)
    token_ids = batch_udf(assemble_token_ids, "binary")(
        F.struct("ranks", rare.alias("rare"))
    )
    return (
        docs.select(key, ranks.alias("ranks"))
        .join(rare_words.hint("merge"), "key", "left")
        .select("key.doc_id", token_ids.alias("token_ids"))
    )


def decode(spark: SparkSession, token_ids: Column, bpe: ByteLevelBpe) -> Column:
    """Decode ``token_ids`` to text, including special tokens.

    The lookup table of token bytes is only as large as the vocabulary, so it is broadcast and
    indexed by id, which preserves token order without a shuffle. Unknown ids are skipped, invalid
    UTF-8 becomes U+FFFD, and null decodes to an empty string.
    """
    pieces = spark.sparkContext.broadcast(bpe.pieces())

    def decode_batch(rows: pa.Array) -> pa.Array:
        ids = [np.frombuffer(row or b"", TOKEN_ID_DTYPE) for row in rows.to_pylist()]
        clipped_ids = np.minimum(np.concatenate(ids), len(pieces.value) - 1)
        texts = concat_binary_by_row(
            pieces.value, clipped_ids, list(map(len, ids))
        ).to_pylist()
        return pa.array(
            [text.decode("utf-8", "replace") for text in texts], pa.string()
        )

    return batch_udf(decode_batch, "string")(token_ids)
