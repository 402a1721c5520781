"""Tokenizer files for tasks, and texts cut into short segments that tokenise on their own."""

from __future__ import annotations

import functools
import os
import re

import numpy as np
from tokenizers import Tokenizer

# Byte-level vocabularies: the split before tokenising never joins a space or line end to what precedes it.
VOCABULARY_FILE = "byte_bpe_50k.json"

# Bytes of segments that a worker remembers, and what each takes besides its text and tokens. Others are
# tokenised again wherever they come up.
REMEMBERED_BYTES = 96 << 20
ENTRY_BYTES = 180
# Pairs of tokens that a worker remembers.
REMEMBERED_PAIRS = 400_000

_UNEVEN = re.compile(r"\s[ \n]|\0")
_CUT = re.compile(r"(?<=\S)(?=[ \n])")


def vocabulary_path() -> str:
    """The default vocabulary, in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def vocabulary(path: str | None) -> str:
    """Contents of a vocabulary file, to be sent to the tasks (a few MB, whatever the input's size)."""
    with open(path or vocabulary_path(), encoding="utf-8") as file:
        return file.read()


@functools.lru_cache(maxsize=2)
def tokenizer_of(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(definition)


def segments(text: str) -> list[str]:
    """Cut a text before every space or line end that follows a visible character.

    Tokens never reach over these cuts, so the tokens of a text are those of its segments.
    """
    if _UNEVEN.search(text):
        return _CUT.split(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")


class SegmentIds:
    """Token ids of texts as little-endian unsigned 32-bit bytes; each distinct segment is encoded once."""

    def __init__(self, definition: str):
        self.tokenizer = tokenizer_of(definition)
        vocab = self.tokenizer.get_vocab()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.width = np.zeros(max(vocab.values()) + 1, np.int64)  # bytes that a token stands for
        for token, i in vocab.items():
            self.width[i] = len(token)
        self.forget()

    def forget(self) -> None:
        """Free the memory of segments; a worker process lives on after its task."""
        self.known: dict[str, bytes] = {"": b""}
        self.size = 0

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: list[str]) -> None:
        """Encode segments, many to a call where they may stand one after another."""
        plain = [s for s in new if s[0] in " \n" and not s[-1].isspace() and not any(t in s for t in self.special)]
        other = list(set(new).difference(plain))
        self.known.update(zip(other, (ids.tobytes() for ids in self._encode(other))))
        groups = [plain[i : i + 500] for i in range(0, len(plain), 500)]
        for group, ids in zip(groups, self._encode(["".join(g) for g in groups])):
            ends = np.cumsum([len(s.encode()) for s in group])
            cuts = np.searchsorted(np.cumsum(self.width[ids]), ends, side="right").tolist()
            data = ids.tobytes()
            self.known.update((s, data[4 * a : 4 * b]) for s, a, b in zip(group, [0, *cuts], cuts))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; null counts as empty."""
        cut = [segments(t or "") for t in texts]
        known = self.known
        new = list({s for parts in cut for s in parts if s not in known})
        self._learn(new)
        out = [b"".join(map(known.__getitem__, parts)) for parts in cut]
        size = sum(ENTRY_BYTES + len(s) + len(known[s]) for s in new)
        if self.size + size > REMEMBERED_BYTES:
            for s in new:
                del known[s]
        else:
            self.size += size
        return out


@functools.lru_cache(maxsize=1)
def segment_ids(definition: str) -> SegmentIds:
    """One memory of segments for all tasks of a worker process."""
    return SegmentIds(definition)
