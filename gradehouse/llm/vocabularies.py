"""Load tokenizers for alignment, each as an encoder and the byte sequence of every token id.

Files are read on the driver and serialized with the tasks, so executors need no local copy.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

Encoder = Callable[[list[str]], list[list[int]]]

# Bytes that a byte-level vocabulary maps to themselves. The rest are remapped starting at U+0100.
_PRINTABLE_BYTES = *range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)

# UTF-8 lead bytes of whitespace characters, plus the remaining control bytes.
WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_SPACE_BETWEEN_WORDS = re.compile(b"[^ ] (?![%s])" % WHITESPACE_LEAD_BYTES)


@dataclass(frozen=True)
class Vocabulary:
    """The bytes of each token id (``spellings``) and a factory to create the encoder in a task.

    The encoder expects texts with a leading space and adds no special tokens. If
    ``keeps_words_apart`` is true, no token spans a word and the next word's leading space, so
    words can be encoded independently.
    """

    spellings: pa.Array
    new_encoder: Callable[[], Encoder]
    keeps_words_apart: bool

    @classmethod
    def of(
        cls, token_bytes: list[bytes], encoder_factory: Callable[[], Encoder]
    ) -> Vocabulary:
        has_cross_word_tokens = any(map(_SPACE_BETWEEN_WORDS.search, token_bytes))
        return cls(
            pa.array(token_bytes, pa.binary()),
            encoder_factory,
            not has_cross_word_tokens,
        )


def load_byte_level_bpe(path: str | Path) -> Vocabulary:
    """Load a byte-level BPE from ``tokenizers`` JSON. Special tokens are encoded as plain text."""
    tokenizer_json = Path(path).read_text("utf-8")

    def create_encoder() -> Encoder:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        return lambda batch: [
            tokenizer.encode(t, add_special_tokens=False).ids for t in batch
        ]

    remapped_bytes = enumerate(
        (byte for byte in range(256) if byte not in _PRINTABLE_BYTES), start=0x100
    )
    byte_decoder = dict(remapped_bytes)
    driver_tokenizer = Tokenizer.from_str(tokenizer_json)
    tokens = map(driver_tokenizer.id_to_token, range(driver_tokenizer.get_vocab_size()))
    token_bytes = [
        token.translate(byte_decoder).encode("latin-1", "replace") for token in tokens
    ]
    return Vocabulary.of(token_bytes, create_encoder)


def load_sentencepiece(path: str | Path) -> Vocabulary:
    """Load a SentencePiece model that adds its own leading space to each text."""
    model = Path(path).read_bytes()

    def create_encoder() -> Encoder:
        processor = SentencePieceProcessor(model_proto=model)
        return lambda batch: processor.encode(
            [text[1:] for text in batch], num_threads=1
        )

    driver_processor = SentencePieceProcessor(model_proto=model)

    def id_to_bytes(token_id: int) -> bytes:
        piece = driver_processor.id_to_piece(token_id)
        if driver_processor.is_byte(token_id):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()

    return Vocabulary.of(
        list(map(id_to_bytes, range(driver_processor.get_piece_size()))), create_encoder
    )
