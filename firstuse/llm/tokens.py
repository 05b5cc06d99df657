"""Token counts and ids from a pretrained byte-level BPE vocabulary."""

import base64
import os
import re
from collections.abc import Iterator

import tiktoken
from pyspark.sql import Column, SparkSession

from firstuse.llm.texts import apply_text_udf

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
# The pre-tokenization regex used by the byte-level vocabularies.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SLICE_CHARACTERS = 100_000
_LAST_WORD_END = re.compile(r".*\S(?= )", re.DOTALL)


def default_vocabulary() -> str:
    """Return the path of the default vocabulary file under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


class Tokenizer:
    """A tokenizer backed by a tiktoken rank file, read on the driver and broadcast to executors.

    One end-of-text token is appended to every text, using the first id after the vocabulary. Null
    or empty text encodes to that token alone.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, pattern: str = PATTERN
    ):
        with open(path or default_vocabulary(), "rb") as rank_file:
            self._ranks = spark.sparkContext.broadcast(rank_file.read())
        self._pattern = pattern
        self._encoding = None

    def count(self, text: Column | str) -> Column:
        """Return the number of tokens in the whole text."""
        return apply_text_udf(
            "count_tokens", lambda value: len(self._encode(value)), "long", text
        )

    def ids(self, text: Column | str) -> Column:
        """Return the token ids of the whole text."""
        return apply_text_udf("token_ids", self._encode, "array<int>", text)

    def _encode(self, text: bytes) -> list[int]:
        if self._encoding is None:
            entries = map(bytes.split, self._ranks.value.splitlines())
            ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
            self._encoding = tiktoken.Encoding(
                "corpus",
                pat_str=self._pattern,
                mergeable_ranks=ranks,
                special_tokens={},
            )
        ids = []
        for chunk in _chunk_text(text.decode(errors="replace")):
            ids += self._encoding.encode_ordinary(chunk)
        ids.append(self._encoding.n_vocab)
        return ids


def _chunk_text(text: str) -> Iterator[str]:
    """Yield chunks small enough for the regex, splitting between a word and a space if possible.

    No token spans such a boundary, so only a very long run without one is tokenized differently.
    """
    start = 0
    while len(text) - start > _SLICE_CHARACTERS:
        match = _LAST_WORD_END.match(text, start, start + _SLICE_CHARACTERS)
        end = match.end() if match else start + _SLICE_CHARACTERS
        yield text[start:end]
        start = end
    yield text[start:]
