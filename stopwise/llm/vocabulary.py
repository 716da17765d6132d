"""Byte-level BPE vocabularies loaded from published tokenizer files."""

import base64
import json
import os
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa

from stopwise.llm.pretokens import Splitter


@dataclass(frozen=True)
class Vocabulary:
    """Tokens indexed by id, and their merge table. A merge's rank is the id of the token it produces.

    It takes a few megabytes regardless of corpus size and is sent to every task.
    """

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    # Ids of tokens that are emitted directly, without merging, when a pre-token matches them exactly.
    direct_ids: np.ndarray
    splitter: Splitter

    @property
    def no_token(self) -> int:
        """A sentinel greater than every token id, also used as the rank of a pair that does not merge."""
        return len(self.tokens)

    def ranks_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Look up the merge rank of each token pair."""
        pair_keys = np.asarray(left, np.int64) << 32 | right
        indices = self.pairs.searchsorted(pair_keys)
        return np.where(
            self.pairs[indices] == pair_keys, self.pair_ranks[indices], self.no_token
        )


def _build_vocabulary(
    token_to_id: dict[bytes, int],
    merges: Iterable[tuple[bytes, bytes]],
    direct_tokens: Iterable[bytes],
    splitter: Splitter,
) -> Vocabulary:
    if any(bytes([byte]) not in token_to_id for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes."
        )
    id_to_token = {token_id: token for token, token_id in token_to_id.items()}
    tokens = pa.array(
        [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
        pa.binary(),
    )
    merge_table = [
        (token_to_id[left] << 32 | token_to_id[right], token_to_id[left + right])
        for left, right in merges
    ]
    pairs, ranks = np.array(
        [*sorted(merge_table), (np.iinfo(np.int64).max, len(tokens))]
    ).T
    byte_ids = np.array([token_to_id[bytes([byte])] for byte in range(256)], np.int32)
    direct_ids = np.array([token_to_id[token] for token in direct_tokens], np.int32)
    return Vocabulary(
        tokens, byte_ids, pairs.copy(), ranks.astype(np.int32), direct_ids, splitter
    )


def from_ranks(ranks: dict[bytes, int]) -> Vocabulary:
    """Build a vocabulary in which two tokens merge whenever their concatenation is also a token."""
    splits = ((token[:i], token[i:]) for token in ranks for i in range(1, len(token)))
    return _build_vocabulary(
        ranks,
        ((a, b) for a, b in splits if a in ranks and b in ranks),
        ranks,
        Splitter.knowing(),
    )


def read_rank_file(path: str | Path) -> Vocabulary:
    """Read a `.tiktoken` file, where each line holds a base64-encoded token and its rank."""
    entries = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return from_ranks({base64.b64decode(token): int(rank) for token, rank in entries})


def _bytes_by_symbol() -> dict[str, int]:
    """Map tokenizer file symbols to bytes. Printable Latin-1 bytes represent themselves; the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + i): byte for i, byte in enumerate(non_printable)
    }


def _is_plain_byte_level(spec: dict) -> bool:
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model = spec["model"]
    unsupported_options = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not any(unsupported_options)
    )


def read_tokenizer_json(path: str | Path) -> Vocabulary:
    """Read a plain byte-level BPE vocabulary from a `tokenizers` file. Added tokens are recognised in input text."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_level(spec):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    symbol_to_byte = _bytes_by_symbol()

    def to_bytes(symbols: str) -> bytes:
        return bytes(map(symbol_to_byte.__getitem__, symbols))

    added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    token_to_id = {
        to_bytes(token): token_id
        for token, token_id in spec["model"]["vocab"].items()
        if token not in added_tokens
    }
    merges = [
        tuple(map(to_bytes, pair.split(" ") if isinstance(pair, str) else pair))
        for pair in spec["model"]["merges"]
    ]
    if (np.diff([token_to_id[left + right] for left, right in merges]) <= 0).any():
        raise ValueError(f"The ids in {path} do not follow the order of its merges.")
    special_tokens = {
        text.encode(): token_id for text, token_id in added_tokens.items()
    }
    return _build_vocabulary(
        token_to_id | special_tokens,
        merges,
        special_tokens,
        Splitter.knowing(list(special_tokens)),
    )


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)
