"""Exact token counts at every prefix of a text.

For byte-pair encoding, the last token of a prefix is the one token that ends
there and may follow the last token of what precedes it. One pass over a word
therefore gives the token count of all its prefixes. With these, any question
about truncation or budgets is answered without encoding a shortened text.
"""

from __future__ import annotations

import bisect
import functools
import itertools
import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outpace.llm.tables import map_texts
from outpace.llm.tokenizers import ENTRY_BYTES, REMEMBERED_BYTES, REMEMBERED_PAIRS, segments, tokenizer_of, vocabulary

TOKEN_LIMIT = 1024

_SPACES = re.compile(r"\s{2,}(?=\S)")
# English contractions that are split off as one word; cut short, they are two.
_CONTRACTIONS = ("'re", "'ve", "'ll")


class PrefixCounts:
    """Token counts of every prefix of a segment, in characters, remembered for each distinct segment."""

    def __init__(self, definition: str):
        tokenizer = tokenizer_of(definition)
        self.words = tokenizer.pre_tokenizer.pre_tokenize_str
        self.merge = tokenizer.model.tokenize
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values() if t.content]
        self.split_special = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.endings = ahocorasick.Automaton()
        for token in tokenizer.get_vocab(with_added_tokens=False):
            self.endings.add_word(token, token)
        self.endings.make_automaton()
        self.neighbours: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes | list[int]] = {"": b"\0"}
        self.size = 0

    def _may_follow(self, left: str, right: str) -> bool:
        """Whether the two tokens stay as they are when encoded together."""
        answer = self.neighbours.get((left, right))
        if answer is None:
            answer = [t.value for t in self.merge(left + right)] == [left, right]
            if len(self.neighbours) < REMEMBERED_PAIRS:
                self.neighbours[left, right] = answer
        return answer

    def _word(self, word: str) -> list[int]:
        """Counts after each byte of a word in the vocabulary's alphabet of bytes."""
        last, counts, done = [""] * len(word), [0] * len(word), -1
        for end, token in self.endings.iter(word):
            before = end - len(token)
            if end != done and (before < 0 or self._may_follow(last[before], token)):
                last[end], done = token, end
                counts[end] = 1 + (counts[before] if before >= 0 else 0)
        return counts

    def _plain(self, text: str) -> list[int]:
        out: list[int] = []
        for word, (begin, end) in self.words(text):
            counts = self._word(word)
            if len(word) != end - begin:  # characters of several bytes
                ends = itertools.accumulate(len(c.encode()) for c in text[begin:end])
                counts = [counts[e - 1] for e in ends]
            elif word in _CONTRACTIONS:
                counts[1] = 2
            base = out[-1] if out else 0
            out += [base + c for c in counts]
        for spaces in _SPACES.finditer(text):  # at the end of a prefix, a run of spaces is one word
            begin, end = spaces.span()
            out[end - 1] = (out[begin - 1] if begin else 0) + self._word(self.words(spaces.group())[0][0])[-1]
        return out

    def _segment(self, text: str) -> list[int]:
        out, begin, base = [], 0, 0
        for special in self.split_special.finditer(text):
            # until it is complete, a special string is ordinary text
            out += [base + c for c in self._plain(text[begin : special.end()])[:-1]]
            head = self._plain(text[begin : special.start()])
            base += (head[-1] if head else 0) + 1
            out.append(base)
            begin = special.end()
        return out + [base + c for c in self._plain(text[begin:])]

    def of_segment(self, text: str) -> bytes | list[int]:
        counts = self.known.get(text)
        if counts is None:
            counts = self._segment(text)
            counts = bytes(counts) if max(counts) < 256 else counts
            # a list holds a pointer for each count
            size = ENTRY_BYTES + len(text) + len(counts) * (1 if isinstance(counts, bytes) else 8)
            if self.size + size <= REMEMBERED_BYTES:
                self.known[text] = counts
                self.size += size
        return counts

    def of_text(self, text: str) -> np.ndarray:
        """Token count of every prefix of a text, from its first character to all of them."""
        parts = [np.frombuffer(c, np.uint8) if isinstance(c, bytes) else np.array(c) for s in segments(text) if s for c in [self.of_segment(s)]]
        if not parts:
            return np.zeros(0, np.int32)
        bases = np.cumsum([0, *(p[-1] for p in parts[:-1])])
        return np.concatenate([p.astype(np.int32) + b for p, b in zip(parts, bases)]).astype(np.int32)

    def total_and_fit(self, text: str, limit: int) -> tuple[int, int]:
        """Tokens of a text, and the length of its longest prefix of at most ``limit`` tokens."""
        parts = segments(text)
        known = self.known.get
        counts = [known(s) or self.of_segment(s) for s in parts]
        total = sum([c[-1] for c in counts])
        if total <= limit:
            return total, len(text)
        nth = bisect.bisect_right(list(itertools.accumulate(c[-1] for c in counts)), limit)
        room = limit - sum(c[-1] for c in counts[:nth])
        within = max((i + 1 for i, c in enumerate(counts[nth]) if c <= room), default=0)
        return total, sum(map(len, parts[:nth])) + within


@functools.lru_cache(maxsize=1)
def prefix_counts(definition: str) -> PrefixCounts:
    """One memory of segments for all tasks of a worker process."""
    return PrefixCounts(definition)


def token_counts(
    docs: DataFrame, limit: int = TOKEN_LIMIT, tokenizer_path: str | None = None, keep_prefixes: bool = False
) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes, n_tokens and fitting_chars, the length in characters of the
    longest prefix of at most ``limit`` tokens.

    ``keep_prefixes`` adds prefix_tokens, the count at every prefix (4 bytes a character). Null texts
    count as empty: no bytes, no tokens. Special strings inside a text are one token, as the tokenizer
    library has it. Needs a byte-level vocabulary file; other columns of ``docs`` are not read.
    """
    definition = docs.sparkSession.sparkContext.broadcast(vocabulary(tokenizer_path))
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))

    def count(batches):
        counter = prefix_counts(definition.value)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            totals, fits = zip(*(counter.total_and_fit(t, limit) for t in texts)) if texts else ((), ())
            out = [*batch.columns[:2], pa.array(totals, pa.int64()), pa.array(fits, pa.int64())]
            if keep_prefixes:
                out.append(pa.array([counter.of_text(t) for t in texts], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(out, names=names)

    names = ["doc_id", "n_bytes", "n_tokens", "fitting_chars"] + ["prefix_tokens"] * keep_prefixes
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_bytes long, n_tokens long, fitting_chars long" + ", prefix_tokens array<int>" * keep_prefixes
    return map_texts(rows, count, schema)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    counts = token_counts(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"), "fitting_chars")
