"""Secrets in texts: keys, tokens and passwords, found by patterns behind a trigram index.

A text can match a pattern only if it holds certain three-letter strings. These follow from the pattern itself: its parse
tree gives a Boolean query over trigrams. Texts are indexed by trigram, some megabytes at a time; each pattern's query is
answered by intersecting and uniting the lists of texts, and only the texts that remain are searched. A pattern without
any necessary trigram searches all texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from re import _constants as kind_of, _parser as pattern_parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityblotter.llm.textarrays import lower_ascii, text_chunks

MOST_STRINGS = 64
MOST_LETTERS = 12


class Rule(NamedTuple):
    """``pattern`` is searched from left to right; matches whose ``group`` is shorter than ``least`` are dropped afterwards."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = [
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
]

# Published formats of credentials, by the prefix or frame that their issuers give them.
FORMAT_RULES = [
    Rule("temporary_access", r"ASIA[A-Z0-9]{14,}"),
    Rule("github_token", r"gh[opsru]_[A-Za-z0-9]{36,}"),
    Rule("github_fine_token", r"github_pat_[A-Za-z0-9_]{22,}"),
    Rule("gitlab_token", r"glpat-[A-Za-z0-9_-]{20,}"),
    Rule("slack_token", r"xox[abeprs]-[A-Za-z0-9-]{10,}"),
    Rule("slack_hook", r"hooks\.slack\.com/services/[A-Za-z0-9/]{20,}"),
    Rule("discord_hook", r"discord(?:app)?\.com/api/webhooks/[0-9]+/[A-Za-z0-9_-]{30,}"),
    Rule("google_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("google_secret", r"GOCSPX-[A-Za-z0-9_-]{28}"),
    Rule("google_access", r"ya29\.[A-Za-z0-9_-]{20,}"),
    Rule("stripe_key", r"[rs]k_(?:live|test)_[A-Za-z0-9]{16,}"),
    Rule("stripe_hook", r"whsec_[A-Za-z0-9]{24,}"),
    Rule("sendgrid_key", r"SG\.[A-Za-z0-9_-]{16,}\.[A-Za-z0-9_-]{16,}"),
    Rule("mailgun_key", r"key-[0-9a-z]{32}"),
    Rule("mailchimp_key", r"[0-9a-f]{32}-us[0-9]{1,2}"),
    Rule("twilio_key", r"SK[0-9a-f]{32}"),
    Rule("npm_token", r"npm_[A-Za-z0-9]{36}"),
    Rule("pypi_token", r"pypi-AgE[A-Za-z0-9_-]{50,}"),
    Rule("docker_token", r"dckr_pat_[A-Za-z0-9_-]{20,}"),
    Rule("digitalocean_token", r"do[opr]_v1_[0-9a-f]{64}"),
    Rule("databricks_token", r"dapi[0-9a-f]{32}"),
    Rule("huggingface_token", r"hf_[A-Za-z]{34}"),
    Rule("shopify_token", r"shp(?:at|ca|pa|ss)_[0-9a-fA-F]{32}"),
    Rule("square_token", r"sq0(?:atp|csp)-[A-Za-z0-9_-]{22,}"),
    Rule("telegram_token", r"[0-9]{8,10}:AA[A-Za-z0-9_-]{33}"),
    Rule("vault_token", r"hv[bs]\.[A-Za-z0-9_-]{24,}"),
    Rule("grafana_token", r"glsa_[A-Za-z0-9]{32}_[0-9a-f]{8}"),
    Rule("linear_key", r"lin_api_[A-Za-z0-9]{40}"),
    Rule("new_relic_key", r"NRAK-[A-Z0-9]{27}"),
    Rule("postman_key", r"PMAK-[0-9a-f]{24}-[0-9a-f]{34}"),
    Rule("pulumi_token", r"pul-[0-9a-f]{40}"),
    Rule("azure_storage_key", r"AccountKey=[A-Za-z0-9+/]{86}=="),
    Rule("signed_web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END (?:[A-Z]+ )*PRIVATE KEY-----)?"),
    Rule("putty_key", r"PuTTY-User-Key-File-[0-9]+:"),
    Rule("bearer", r"(?i:authorization)\x20*:\x20*(?i:bearer|basic)\x20+([A-Za-z0-9+/_.=~-]+)", 1, 16),
    Rule("address_password", r"[A-Za-z][A-Za-z0-9+.-]{1,20}://[^\s/:@]{1,64}:([^\s/:@]{1,128})@", 1, 3),
]
RULES = [*BASE_RULES, *FORMAT_RULES]


# A query is True (any text), a trigram, or ("and" | "or", queries).

def _join(operator: str, queries: list):
    queries = list(dict.fromkeys(queries))
    if operator == "or" and True in queries:
        return True
    queries = [q for q in queries if q is not True]
    if not queries:
        return True
    return queries[0] if len(queries) == 1 else (operator, tuple(queries))


def _any_of(strings: set[str]):
    """What a text must hold if it holds one of ``strings``."""
    return _join("or", [_join("and", [s[i:i + 3] for i in range(len(s) - 2)]) for s in sorted(strings)])


def _letters(items) -> set[str] | None:
    """The few characters that a class can match, in lower case; None if they are many."""
    found = set()
    for what, value in items:
        if what is kind_of.LITERAL:
            found.add(chr(value).lower())
        elif what is kind_of.RANGE and value[1] - value[0] < MOST_LETTERS:
            found.update(chr(c).lower() for c in range(value[0], value[1] + 1))
        else:
            return None
    return found if len(found) <= MOST_LETTERS else None


def _walk(items, strings: set[str]) -> tuple[object, set[str]]:
    """Query of a sequence and the strings with which a match of it can end, given those before it."""
    needs = []

    def extend(more: set[str]) -> None:
        nonlocal strings
        joined = {a + b for a in strings for b in more}
        if len(joined) > MOST_STRINGS:
            needs.append(_any_of(strings))
            joined = more
        strings = joined

    def cut() -> None:
        nonlocal strings
        needs.append(_any_of(strings))
        strings = {""}

    for what, value in items:
        if what is kind_of.LITERAL:
            extend({chr(value).lower()})
        elif what is kind_of.IN and _letters(value):
            extend(_letters(value))
        elif what is kind_of.SUBPATTERN:
            query, strings = _walk(value[-1], strings)
            needs.append(query)
        elif what is kind_of.BRANCH:
            ways = [_walk(way, {""}) for way in value[1]]
            if all(query is True for query, _ in ways) and all(_is_plain(way) for way in value[1]):
                extend(set().union(*(ends for _, ends in ways)))
            else:
                cut()
                needs.append(_join("or", [_join("and", [query, _any_of(ends)]) for query, ends in ways]))
        elif what in (kind_of.MAX_REPEAT, kind_of.MIN_REPEAT, kind_of.POSSESSIVE_REPEAT):
            least, most, inner = value
            if (least, most) == (0, 1) and _is_plain(inner):
                extend({""} | _walk(inner, {""})[1])
                continue
            for _ in range(min(least, 3)):
                query, strings = _walk(inner, strings)
                needs.append(query)
            if (least, most) != (min(least, 3),) * 2:
                cut()
        elif what is not kind_of.AT:
            cut()
    return _join("and", needs), strings


def _is_plain(items) -> bool:
    """Whether a part of a pattern is nothing but characters and small classes, so that its strings can be listed."""
    return all(what is kind_of.LITERAL or what is kind_of.IN and _letters(value) for what, value in items)


def trigram_query(pattern: str):
    """Boolean query over lower-case trigrams that every text with a match answers; True if no trigram is necessary."""
    query, ends = _walk(pattern_parser.parse(pattern), {""})
    return _join("and", [query, _any_of(ends)])


def trigrams_of(query) -> set[str]:
    return {query} if isinstance(query, str) else set() if query is True else set().union(*map(trigrams_of, query[1]))


class TrigramIndex:
    """For each wanted trigram the texts of a chunk that hold it, in order."""

    def __init__(self, numbers: np.ndarray, count: int, data: np.ndarray, offsets: np.ndarray):
        low = lower_ascii(data).astype(np.int32)
        number = numbers[(low[:-2] << 16) + (low[1:-1] << 8) + low[2:]] if len(low) > 2 else np.zeros(0, np.uint16)
        at = np.flatnonzero(number)
        texts = len(offsets) - 1
        both = np.unique(number[at].astype(np.int64) * texts + np.searchsorted(offsets, at, "right") - 1)
        self.texts, self.all = both % texts, np.arange(texts)
        self.ends = np.searchsorted(both, np.arange(count + 2) * texts)

    def search(self, query, number_of: dict[str, int]) -> np.ndarray:
        if query is True:
            return self.all
        if isinstance(query, str):
            n = number_of[query]
            return self.texts[self.ends[n]:self.ends[n + 1]]
        found = self.search(query[1][0], number_of)
        for part in query[1][1:]:
            if query[0] == "or":
                found = np.union1d(found, self.search(part, number_of))
            elif len(found):
                found = np.intersect1d(found, self.search(part, number_of), assume_unique=True)
        return found


def _scan(rules: list[Rule]):
    queries = [trigram_query(r.pattern) for r in rules]
    number_of = {t: n for n, t in enumerate(sorted(set().union(*map(trigrams_of, queries))), 1)}
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = np.zeros(1 << 24, np.uint16)
        for trigram, n in number_of.items():
            a, b, c = trigram.encode("latin-1")
            numbers[(a << 16) + (b << 8) + c] = n
        compiled = [re.compile(r.pattern, re.ASCII) for r in rules]
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(1)):
                index = TrigramIndex(numbers, len(number_of), data, offsets)
                texts = [t or "" for t in batch.column(1).slice(first, len(offsets) - 1).to_pylist()]
                found: list[list] = [[] for _ in texts]
                for place, (rule, query, pattern) in enumerate(zip(rules, queries, compiled)):
                    for i in index.search(query, number_of).tolist():
                        for match in pattern.finditer(texts[i]):
                            if len(match[rule.group]) >= rule.least:
                                found[i].append((match.start(), place, match.end()))
                spans = [[{"kind": rules[place].kind, "start": start, "end": end} for start, place, end in sorted(f)] for f in found]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), pa.array(spans, pa.list_(span))],
                                                 ["doc_id", "secrets"])
    return run


def scan_secrets(docs: DataFrame, rules: list[Rule] = RULES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find what looks like a credential in every text.

    Returns a row per input row: ``doc_id`` and ``secrets``, an array of ``kind``, ``start`` and ``end`` (characters from 0,
    end exclusive), by start and then in the order of ``rules``. Matches of one rule don't overlap, those of different rules
    may. NULL and empty texts hold nothing and give an empty array. Repeated rows give repeated results, a NULL id stays
    NULL and other columns are ignored.
    """
    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(
        _scan(rules), "doc_id long, secrets array<struct<kind:string,start:long,end:long>>")


def summarize_secrets(found: DataFrame) -> DataFrame:
    """One row per text of :func:`scan_secrets`: counts of the three general kinds, a digest of their places, and all spans."""
    base = [r.kind for r in BASE_RULES]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in base),
                        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))
