"""Escaping, parsing and tokenization for the chat template ``<turn>role<text>content</turn>``."""

import re
from collections.abc import Sequence

import tiktoken

from pedalake.llm.vocabulary import Vocabulary

OPEN, TEXT, CLOSE = MARKERS = "<turn>", "<text>", "</turn>"
TRAINED_ROLE = "assistant"

_TURN_PATTERN = re.compile(f"{OPEN}(.*?){TEXT}(.*?){CLOSE}", re.DOTALL)
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
# The tokenizer can't handle very long words, so chunk long texts, preferably before a word, where it splits anyway.
_CHUNK_PATTERN = re.compile(r".{1,20000}(?= \S|\Z)|.{20000}", re.DOTALL)


def escape(text: str) -> str:
    """Escape backslashes and template markers so that the text cannot open or close a turn."""
    text = text.replace("\\", "\\\\")
    for marker in MARKERS:
        text = text.replace(marker, f"<\\{marker[1:]}")
    return text


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1", text)


def parse(formatted: str) -> list[dict[str, str]]:
    """Parse a formatted conversation into the role and text of each turn."""
    return [
        {"role": unescape(role), "text": unescape(text)}
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


class ChatTokenizer:
    """Tokenizer that appends the three template markers to the vocabulary as special tokens."""

    def __init__(self, vocabulary: Vocabulary):
        self._ids = {
            marker: len(vocabulary.pieces) + index
            for index, marker in enumerate(MARKERS)
        }
        self._encoding = tiktoken.Encoding(
            "chat",
            pat_str=vocabulary.pattern,
            mergeable_ranks=vocabulary.ranks(),
            special_tokens=self._ids,
        )

    def encode_turn(self, role: str, text: str) -> tuple[list[int], list[bool]]:
        """Return a turn's token ids and loss mask. The mask is true only for assistant text."""
        header = [self._ids[OPEN], *self._encode(role), self._ids[TEXT]]
        body = self._encode(text)
        return [*header, *body, self._ids[CLOSE]], [False] * len(header) + [
            role == TRAINED_ROLE
        ] * len(body) + [False]

    def decode(self, token_ids: Sequence[int]) -> str:
        return self._encoding.decode(token_ids)

    def _encode(self, text: str) -> list[int]:
        chunks = _CHUNK_PATTERN.findall(escape(text))
        return [
            token for chunk in chunks for token in self._encoding.encode_ordinary(chunk)
        ]
