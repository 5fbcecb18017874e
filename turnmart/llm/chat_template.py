"""Chat template with role delimiters, reversible escaping and tokenization."""

import base64
import re
from functools import lru_cache
from pathlib import Path

import tiktoken

ASSISTANT = "assistant"
# Opening and closing tokens per role. Any other role name is written between ROLE and TEXT.
ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("<s>", "</s>"),
}
ROLE, TEXT, END = "[ROLE]", "[TEXT]", "[/ROLE]"
SPECIAL_TOKENS = (
    *(token for pair in ROLE_DELIMITERS.values() for token in pair),
    ROLE,
    TEXT,
    END,
)

# Pre-tokenization pattern applied before byte-level BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SPECIAL_TOKEN_PATTERN = re.compile(f"({'|'.join(map(re.escape, SPECIAL_TOKENS))})")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
# Encode in chunks because the tokenizer's stack grows with the longest unbroken run of characters.
# Splitting before a word does not change the token ids.
_TEXT_CHUNK_PATTERN = re.compile(r".{1,16384}(?:\Z|(?<=\S)(?= ))|.{1,16384}", re.DOTALL)
_ROLE_BY_OPENING_TOKEN = {
    opening: role for role, (opening, _) in ROLE_DELIMITERS.items()
}


def escape(text: str) -> str:
    """Double every backslash and insert one after the first character of each special token."""
    return _SPECIAL_TOKEN_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(escaped: str) -> str:
    """Reverse ``escape`` and return the original text."""
    return _ESCAPE_PATTERN.sub(r"\1", escaped)


def parse_conversation(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into one ``(role, text)`` pair per turn."""
    parts = _SPECIAL_TOKEN_PATTERN.split(formatted)
    turns = []
    for before, delimiter, after in zip(
        parts[::2], parts[1::2], parts[2::2], strict=False
    ):
        if delimiter == TEXT or delimiter in _ROLE_BY_OPENING_TOKEN:
            turns.append(
                (
                    _ROLE_BY_OPENING_TOKEN.get(delimiter) or unescape(before),
                    unescape(after),
                )
            )
    return turns


class ChatTemplate:
    """Tokenizer for chat turns, backed by a byte-level BPE rank file.

    Special tokens are assigned the ids that follow the highest rank.
    """

    def __init__(self, ranks_path: str) -> None:
        lines = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._marks = {
            token: token_id
            for token_id, token in enumerate(SPECIAL_TOKENS, max(ranks.values()) + 1)
        }
        self._encoding = tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self._marks,
        )

    def encode(self, role: str, text: str) -> list[int]:
        """Encode one turn as token ids, starting and ending with its role delimiters."""
        opening, closing = ROLE_DELIMITERS.get(role, (ROLE, END))
        role_ids = (
            [] if role in ROLE_DELIMITERS else [*self._plain(role), self._marks[TEXT]]
        )
        return [
            self._marks[opening],
            *role_ids,
            *self._plain(text),
            self._marks[closing],
        ]

    def decode(self, ids: list[int]) -> str:
        """Decode token ids into formatted text."""
        return self._encoding.decode(ids, errors="strict")

    def _plain(self, text: str) -> list[int]:
        encoded_chunks = map(
            self._encoding.encode_ordinary, _TEXT_CHUNK_PATTERN.findall(escape(text))
        )
        return [token for ids in encoded_chunks for token in ids]


@lru_cache(maxsize=1)
def load_template(ranks_path: str) -> ChatTemplate:
    """Load the template for a rank file, caching it per process."""
    return ChatTemplate(ranks_path)
