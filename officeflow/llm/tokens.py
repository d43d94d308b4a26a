"""Encoding texts with a ``tokenizers`` definition inside Spark tasks.

Byte-level tokenizers never merge across the white space between words, so the
ids of a text are those of its words in a row.  Each Python worker keeps the ids
of the words it has met and asks the tokenizer only for new ones.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

#: Words whose ids a worker keeps; beyond that it starts afresh.
KEPT_WORDS = 1_000_000
#: Characters of the texts that are cut into words together.
GROUP_CHARS = 1 << 22

# Texts are cut at ASCII white space, which is unsafe where it touches any other.
_RARE_SPACE = r"\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_ENTANGLED = rf"[{_RARE_SPACE}][\t-\r {_RARE_SPACE}]|[\t-\r ][{_RARE_SPACE}]"
_ENCODERS: dict[tuple[str, bool], Encoder] = {}


def cuts(data: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Where words start in UTF-8 ``data`` whose texts each end with one more byte, at ``stops``.

    A space belongs to the word after it.  Of several white-space characters before
    a word, only the last is apart from the others.
    """
    space = (data == 32) | (data - np.uint8(9) < 5)
    stop = np.zeros(len(data), dtype=bool)
    stop[stops] = True
    word = ~(space | stop)
    first = np.ones(len(data), dtype=bool)
    first[1:] = stop[1:] | stop[:-1] | space[1:] & word[:-1] | word[1:] & space[:-1] & (data[:-1] != 32)
    first[:-1] |= space[:-1] & word[1:]
    return np.flatnonzero(first)


class Encoder:
    """Ids of texts, as ``tokenizers`` gives them.

    Strings that look like special tokens are plain text, which is safer for training,
    unless ``specials`` asks for the ids of those tokens.
    """

    def __init__(self, definition: str, specials: bool = False):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task a core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = not specials
        parts = json.loads(definition)
        added = [re.escape(t["content"]) for t in parts.get("added_tokens") or ()] if specials else []
        self.entangled = "|".join([_ENTANGLED, *added])
        before = parts.get("pre_tokenizer") or {}
        newline = self._ids("\n")
        self.by_word = (before.get("type") == "ByteLevel" and before.get("use_regex", True)
                        and not before.get("add_prefix_space") and not parts.get("normalizer")
                        and len(newline) == 1)
        self.newline = newline[0] if self.by_word else None
        self.words: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
                        dtype="<u4")

    def _learn(self, words: list[str]) -> None:
        """Encode new words in one go, one a line, and cut the ids at the line ends."""
        known, ended = self.words, {}
        for word in words:
            stem = word.rstrip(string.punctuation)
            # Punctuation after a letter has ids of its own, whatever the word.
            if len(stem) < len(word) and stem[-1:].isalpha():
                ended[word] = stem, word[len(stem):]
        lines = {part for parts in ended.values() for part in parts if part not in known}
        lines.update(word for word in words if word not in ended)
        # White space at the end of a line would join the line end.
        for word in [word for word in lines if word[-1].isspace()]:
            lines.remove(word)
            known[word] = self._ids(word).tobytes()
        if lines:
            ids = self._ids("\n".join(lines) + "\n")
            ends = np.flatnonzero(ids == self.newline) * 4
            raw, start = ids.tobytes(), 0
            for word, end in zip(lines, ends.tolist(), strict=True):
                known[word] = raw[start:end]
                start = end + 4
        for word, (stem, tail) in ended.items():
            known[word] = known[stem] + known[tail]

    def _encode_group(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of some texts, looking up each of their distinct words once."""
        entangled = pc.match_substring_regex(pa.array(texts, pa.large_string()), self.entangled).to_pylist()
        raw = [b"" if whole else text.encode() for text, whole in zip(texts, entangled, strict=True)]
        data = b"\0".join([*raw, b""])
        stops = np.cumsum([len(x) + 1 for x in raw]) - 1
        first = cuts(np.frombuffer(data, dtype=np.uint8), stops)
        words = pa.LargeStringArray.from_buffers(
            len(first), pa.py_buffer(np.append(first, len(data))), pa.py_buffer(data)).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
        known = [self.words.get(word) for word in distinct]
        new = [i for i, ids in enumerate(known) if ids is None]
        self._learn([distinct[i] for i in new])
        for i in new:
            known[i] = self.words[distinct[i]]
        found = pa.array(known, pa.large_binary()).take(words.indices)
        _, ends, ids = found.buffers()
        ids, ends = np.frombuffer(ids, dtype="<u4"), np.frombuffer(ends, dtype=np.int64) // 4
        stops = np.searchsorted(first, stops)
        starts = np.append(0, stops[:-1] + 1)
        return [self._ids(text) if whole else ids[start:stop] for text, whole, start, stop in zip(
            texts, entangled, ends[starts].tolist(), ends[stops].tolist(), strict=True)]

    def encode(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """One array of unsigned 32-bit ids for each text; NULL counts as empty."""
        if not self.by_word:
            return [self._ids(text or "") for text in texts]
        out: list[np.ndarray] = []
        group, size = [], 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size >= GROUP_CHARS:
                out += self._encode_group(group)
                group, size = [], 0
        return out + self._encode_group(group) if group else out


def default_tokenizer() -> str:
    """Path of the byte-level tokenizer in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def ship(spark: SparkSession, path: str | None = None, specials: bool = False) -> Broadcast:
    """What the tasks need to encode (a few MB); executors need no file of their own."""
    with open(path or default_tokenizer(), encoding="utf-8") as file:
        return spark.sparkContext.broadcast((file.read(), specials))


def encoder(shipped: tuple[str, bool]) -> Encoder:
    """This worker's encoder for what was shipped, made once."""
    definition, specials = shipped
    key = hashlib.sha256(definition.encode()).hexdigest(), specials
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(definition, specials)
    return _ENCODERS[key]
