"""A serializable word-level suffix array index for one shard of a corpus."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gradehouse.llm import arrays
from gradehouse.llm.arrays import TokenizedBatch
from gradehouse.llm.suffix_search import END, SuffixIndex

SHARD_SCHEMA = (
    "keys array<struct<doc_id:long,doc:long,version:long>>,"
    " vocabulary binary, tokens binary, bounds binary, suffixes binary"
)

# Each serialized shard is a multi-megabyte row, so Parquet must check page size after every row.
STORAGE_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}

_STORAGE_DTYPES = {
    "vocabulary": "<u8",
    "tokens": "<i4",
    "bounds": "<i8",
    "suffixes": "<i4",
}
_BIGRAM_HASH_BITS = 22


@dataclass(frozen=True)
class ShardIndex:
    """Suffix array index over the documents of one shard.

    Document ``i`` has its key in row ``i`` of ``keys`` and its tokens in
    ``tokens[bounds[i]:bounds[i + 1]]``.
    """

    keys: pa.RecordBatch
    vocabulary: pa.Array
    tokens: np.ndarray
    bounds: np.ndarray
    suffixes: SuffixIndex

    @classmethod
    def of(
        cls,
        docs: pa.RecordBatch,
        vocabulary: pa.Array | None = None,
        depth: float = math.inf,
    ) -> ShardIndex:
        """Build an index of the ``text`` column.

        Any phrase is searchable by default. Pass ``vocabulary`` and ``depth`` to support only
        phrases of up to ``depth`` words from that vocabulary.
        """
        words = tokenize_words(docs["text"])
        if vocabulary is None:
            vocabulary = pc.unique(words.hashes())
        tokens = encode_words(words, vocabulary)
        bounds = arrays.counts_to_offsets(words.counts + 1)
        keys = docs.drop_columns("text")
        return cls(keys, vocabulary, tokens, bounds, SuffixIndex(tokens, depth))

    def stored(self) -> pa.RecordBatch:
        """Serialize the index to a single row matching ``SHARD_SCHEMA``."""
        buffers = self.vocabulary, self.tokens, self.bounds, self.suffixes.order
        keys = pa.ListArray.from_arrays(
            [0, len(self.keys)], self.keys.to_struct_array()
        )
        fields = zip(_STORAGE_DTYPES.items(), buffers)
        row = {
            name: [np.asarray(buffer, dtype).tobytes()]
            for (name, dtype), buffer in fields
        }
        return pa.record_batch({"keys": keys} | row)

    @classmethod
    def restored(cls, batches: Iterable[pa.RecordBatch]) -> Iterator[ShardIndex]:
        for batch in batches:
            for i in range(len(batch)):
                vocabulary, tokens, bounds, order = (
                    np.frombuffer(batch[name][i].as_py(), dtype)
                    for name, dtype in _STORAGE_DTYPES.items()
                )
                keys = pa.RecordBatch.from_struct_array(batch["keys"][i].values)
                suffixes = SuffixIndex(tokens, math.inf, order.astype(np.int64))
                yield cls(keys, pa.array(vocabulary), tokens, bounds, suffixes)

    def may_hold(
        self, query: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Check whether each phrase ``query[start:start + length]`` might occur in this shard.

        Rejects most phrases that contain a bigram absent from the shard. The check takes constant
        time per phrase and has no false negatives, so it can be used to skip searches.
        """
        is_missing = np.ones(1 << _BIGRAM_HASH_BITS, bool)
        is_missing[_hash_bigrams(self.tokens)] = False
        missing_cumsum = arrays.counts_to_offsets(is_missing[_hash_bigrams(query)])
        return missing_cumsum[starts + lengths - 1] == missing_cumsum[starts]


def tokenize_words(texts: pa.Array | pa.ChunkedArray) -> TokenizedBatch:
    """Split texts into runs of ASCII alphanumeric and non-ASCII characters, lowercasing A-Z."""

    def is_word_byte(data: np.ndarray) -> np.ndarray:
        return (data - ord("a") < 26) | (data - ord("0") < 10) | (data > 0x7F)

    return TokenizedBatch(pc.ascii_lower(texts), is_word_byte)


def encode_words(words: TokenizedBatch, vocabulary: pa.Array) -> np.ndarray:
    """Encode words as token ids, appending ``END`` to each text.

    Out-of-vocabulary words are also encoded as ``END``, so they terminate any match.
    """
    return np.insert(
        _lookup_token_ids(words.hashes(), vocabulary, END), words.bounds[1:], END
    )


def remap_tokens(
    tokens: np.ndarray, old_vocab: pa.Array, new_vocab: pa.Array, unknown_id: int
) -> np.ndarray:
    """Map token ids from ``old_vocab`` to ``new_vocab``, using ``unknown_id`` for missing words."""
    return (
        tokens
        if old_vocab is new_vocab
        else np.insert(_lookup_token_ids(old_vocab, new_vocab, unknown_id), 0, END)[
            tokens
        ]
    )


def _lookup_token_ids(
    hashes: np.ndarray | pa.Array, vocabulary: pa.Array, unknown_id: int
) -> np.ndarray:
    return pc.index_in(hashes, vocabulary).fill_null(unknown_id - 1).to_numpy() + 1


def _hash_bigrams(tokens: np.ndarray) -> np.ndarray:
    tokens_u64 = tokens.astype(np.uint64)
    return (
        arrays.fast_mix_inplace(tokens_u64[:-1] << 32 | tokens_u64[1:])
        >> 64 - _BIGRAM_HASH_BITS
    ).view(np.int64)
