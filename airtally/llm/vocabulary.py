"""Byte-level BPE vocabularies, loaded from the JSON files of the `tokenizers` library."""

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from airtally.llm.pair_index import MergeRules

# Expected config for tokenizers that apply NFC, collapse whitespace and lowercase, then drop
# whitespace during pre-tokenisation.
NORMALISER_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
NORMALISED_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LATIN_LETTER_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿ]"


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to `name` in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return Path(tokenizer_dir) / name


class Vocabulary:
    """Tokens, merges and pre-tokenisation rules from a tokenizer file, needed only on the driver.

    Two variants are supported: plain byte-level BPE, and byte-level BPE that lowercases, drops
    whitespace and uses an end-of-word suffix. Any other config is rejected to avoid tokenising
    incorrectly. The file's truncation, padding and post-processing settings are not applied.
    """

    def __init__(self, path: str | Path):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        _check_supported(model, added_tokens)
        token_to_id = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        self.special_ids = {token["content"]: token["id"] for token in added_tokens}
        self.size = max([*token_to_id.values(), *self.special_ids.values()]) + 1

        self._folds = _normalises_text(spec)
        # `tokenizers` only pre-tokenises text that misses the fast path, so it needs no vocab or merges.
        empty_model = model | {"vocab": {}, "merges": []}
        tokenizer = Tokenizer.from_str(json.dumps(spec | {"model": empty_model}))
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        special_tokens = sorted(self.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )

        alphabet = _bytes_to_unicode()
        self._to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        rules = np.array(
            [(token_to_id[a], token_to_id[b], token_to_id[a + b]) for a, b in pairs],
            np.int32,
        ).reshape(-1, 3)
        base_ids = [
            token_to_id[char + suffix]
            for suffix in ("", word_suffix)
            for char in alphabet
        ]
        self.merges = MergeRules(rules, base_ids, self.size)

        # The extra entry at the end decodes any out-of-vocabulary id to empty bytes.
        id_to_bytes = [b""] * (self.size + 1)
        for token, token_id in (token_to_id | self.special_ids).items():
            if token in self.special_ids:
                id_to_bytes[token_id] = token.encode()
            else:
                stem = token.removesuffix(word_suffix)
                id_to_bytes[token_id] = self._bytes(stem) + (
                    b"" if stem == token else b" "
                )
        self.spellings = pa.array(id_to_bytes, pa.binary())

    def words(self, text: str) -> list[bytes]:
        """Pre-tokenise `text` into words and special tokens. Merges never cross these boundaries."""
        words = []
        for i, part in enumerate(self._special.split(text)):
            if i % 2:
                words.append(part.encode())
            else:
                part = self._normalizer.normalize_str(part) if self._folds else part
                pre_tokens = self._pre_tokenizer.pre_tokenize_str(part)
                words += [self._bytes(word) for word, _ in pre_tokens]
        return words

    def lone_words(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Fast path for `words`: return a mask of texts that are one Latin word, and those words."""
        prefix_pattern = r"\s*" if self._folds else " ?"
        is_single_word = pc.match_substring_regex(
            texts, f"^{prefix_pattern}{LATIN_LETTER_PATTERN}+$"
        )
        words = texts.filter(is_single_word)
        words = (
            pc.utf8_lower(pc.ascii_ltrim_whitespace(words)) if self._folds else words
        )
        return is_single_word.to_numpy(zero_copy_only=False), words.cast(pa.binary())

    def _bytes(self, token: str) -> bytes:
        return token.translate(self._to_byte).encode("latin-1")


def _bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next code point from U+0100."""
    fallback_code_points = iter(range(256, 512))
    visible_mask = [chr(byte).isprintable() and byte != 0x20 for byte in range(256)]
    return [
        chr(byte if is_visible else next(fallback_code_points))
        for byte, is_visible in enumerate(visible_mask)
    ]


def _check_supported(model: dict, added_tokens: list[dict]) -> None:
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    if model["type"] != "BPE" or any(
        model.get(option) for option in unsupported_options
    ):
        raise ValueError(
            f"Only BPE without {', '.join(unsupported_options)} is supported"
        )
    for token in added_tokens:
        has_unsupported_flag = any(
            token[flag] for flag in ("single_word", "lstrip", "rstrip", "normalized")
        )
        if has_unsupported_flag or re.search(r"[\x00-/]", token["content"]):
            raise ValueError(f"The added token {token['content']!r} is not supported")


def _normalises_text(spec: dict) -> bool:
    match spec["normalizer"], spec["pre_tokenizer"]:
        case None, {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            return False
        case {"normalizers": steps}, {
            "pretokenizers": [
                {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        } if (steps, pattern) == (NORMALISER_STEPS, NORMALISED_WORD_PATTERN):
            return True
    raise ValueError("This normaliser and pre-tokeniser are not supported")
