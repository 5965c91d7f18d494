"""Exact token counts at every prefix of a text, and its token ids.

For a vocabulary that drops white space no token crosses a blank, so the count of a prefix is the count of the prefix
one word shorter plus that word's tokens. Each distinct word is encoded once; the sums over prefixes then answer how
many tokens a text has, how many words fit a budget and where to cut, without encoding the text again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOCABULARY = os.path.join("$TOKENIZER_DIR", "word_bpe_49k.json")
MAX_KEPT_WORDS = 500_000
MAX_KEPT_LENGTH = 48
MARKS = ",.;:!?"
LATIN = "".join(c for c in map(chr, range(0x250)) if c.isalpha() and c == c.lower())


class WordEncoder:
    """Token ids of words, each distinct one of a run of texts encoded once. ``path`` may name environment variables.

    The vocabulary ignores case and never joins a letter with a mark after it, so words that differ only in these share the
    encoding of their letters. Encodings are kept for later texts, up to ``MAX_KEPT_WORDS``.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(os.path.expandvars(path))
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.kept: dict[str, bytes] = {}
        self.marks = {mark: self._whole([mark])[0] for mark in MARKS} | {"": b""}
        # Words of Latin letters can go to the model at once, spelled in its alphabet, if nothing before it splits them.
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str if self.tokenizer.pre_tokenizer else lambda text: [(text, None)]
        self.spelling = {ord(c): "".join(part for part, _ in split(c)) for c in LATIN}
        self.direct = ([part for part, _ in split(LATIN)] == [LATIN.translate(self.spelling)]
                       and not any(t.content.isalpha() for t in self.tokenizer.get_added_tokens_decoder().values()))

    def _whole(self, words: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Put the ids of ``words`` into ``kept``."""
        other = []
        for word in words:
            if self.direct and word.isalpha() and (word.isascii() or max(word) <= LATIN[-1]):
                ids = [token.id for token in self.model.tokenize(word.translate(self.spelling))]
                self.kept[word] = pack(f"<{len(ids)}I", *ids)
            else:
                other.append(word)
        self.kept.update(zip(other, self._whole(other)))

    def _encode(self, words: list[str]) -> list[bytes]:
        """The ids of each word as little-endian unsigned 32-bit numbers."""
        out = list(map(self.kept.get, words))
        places, keys, marks = [], [], []
        for i, word in enumerate(words):
            if out[i] is None:
                mark = word[-1:] if word[-1:] in self.marks else ""
                letters = word[:-1] if mark else word
                # A capital sigma has two small forms, which Python tells apart by place.
                alone = letters.isalpha() and "\u03a3" not in letters
                places.append(i)
                keys.append(letters.lower() if alone else word)
                marks.append(mark if alone else "")
        new = [key for key in dict.fromkeys(keys) if key not in self.kept]
        self._learn(new)
        for i, key, mark in zip(places, keys, marks):
            out[i] = self.kept[key] + self.marks[mark]
        for key in new:
            if len(key) > MAX_KEPT_LENGTH:
                del self.kept[key]
        if len(self.kept) > MAX_KEPT_WORDS:
            # The older half goes.
            self.kept = dict(islice(self.kept.items(), len(self.kept) - MAX_KEPT_WORDS // 2, None))
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(offsets of the texts' words, distinct word of each word, offsets of the distinct words' ids, these ids).

        Words end at blanks and line feeds; other white space is inside them. NULL is empty.
        """
        split = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        ids = self._encode(words.dictionary.to_pylist())
        ends = np.append(0, np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))) // 4
        counts = pc.list_value_length(split).to_numpy()
        return np.append(0, np.cumsum(counts, dtype=np.int64)), words.indices.to_numpy(), ends, np.frombuffer(b"".join(ids), "<u4")


@lru_cache(1)
def shared_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs, so that each task finds the words of those before it."""
    return WordEncoder(path)


def runs_of_texts(column: pa.Array, size: int = 1 << 23) -> Iterator[tuple[int, pa.Array]]:
    """(index of the first text, texts) for runs of whole texts of about ``size`` bytes."""
    held = np.cumsum(pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(column):
        before = held[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(held, before + size, "right")))
        yield first, column.slice(first, last - first)
        first = last


def _count(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(path)
        for batch in batches:
            for first, texts in runs_of_texts(batch.column(1)):
                ends, word, at, _ = encoder.encode(texts)
                total = np.append(0, np.cumsum(np.diff(at)[word]))
                prefix = (total[1:] - np.repeat(total[ends[:-1]], np.diff(ends))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pc.binary_length(texts).fill_null(0).cast(pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(prefix))],
                    ["doc_id", "n_bytes", "prefix_tokens"])
    return run


def token_prefixes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   vocabulary: str = VOCABULARY) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``prefix_tokens``, the exact token count of each prefix that ends with a word.

    Words end at blanks and line feeds; two of these in a row enclose an empty word, so element ``k`` belongs to the text
    before its ``k + 1``-th blank or line feed and the last element to the whole text. NULL texts count as empty: one
    prefix of 0 tokens. ``vocabulary`` is a file of the tokenizers library whose tokens hold no white space. Repeated
    rows give repeated results; other columns are ignored.
    """
    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(
        _count(vocabulary), "doc_id long, n_bytes long, prefix_tokens array<int>")


def with_token_budget(prefixes: DataFrame, limit: int = 2048) -> DataFrame:
    """Whole counts from :func:`token_prefixes`: ``n_tokens``, ``over_limit`` and how many words fit ``limit`` tokens."""
    return prefixes.select("doc_id", "n_bytes", F.element_at("prefix_tokens", -1).cast("long").alias("n_tokens"),
                           (F.element_at("prefix_tokens", -1) > limit).alias("over_limit"),
                           F.size(F.filter("prefix_tokens", lambda n: n <= limit)).cast("long").alias("words_in_limit"))
