"""Byte-level BPE vocabularies loaded from tiktoken-format rank files."""

import base64
import os
from dataclasses import dataclass
from pathlib import Path

# Pre-tokenization regex. BPE merges apply only within each match.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


@dataclass(frozen=True)
class Vocabulary:
    """``pieces[i]`` holds the bytes of token ``i``. Token ids are also merge ranks: lower ranks are merged first."""

    pieces: tuple[bytes, ...]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if len({piece for piece in self.pieces if len(piece) == 1}) < 256:
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte."
            )

    @classmethod
    def load(
        cls, filename: str = MULTILINGUAL_RANKS_FILE, directory: str | None = None
    ) -> "Vocabulary":
        """Load a rank file from ``directory`` (default: $TOKENIZER_DIR). Executors don't need the file."""
        lines = (
            Path(directory or os.environ["TOKENIZER_DIR"], filename)
            .read_bytes()
            .splitlines()
        )
        pieces = {
            int(rank): base64.b64decode(piece)
            for piece, rank in map(bytes.split, filter(None, lines))
        }
        if sorted(pieces) != list(range(len(pieces))):
            raise ValueError(f"The ranks in {filename} must count from 0 without gaps.")
        return cls(tuple(pieces[rank] for rank in range(len(pieces))))

    def ranks(self) -> dict[bytes, int]:
        return {piece: rank for rank, piece in enumerate(self.pieces)}
