"""Corpus operators against brute force over small made-up rows, with NULLs, empty texts, ties and repeated rows."""

import hashlib
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cityblotter.llm import shingle_join, tokens
from cityblotter.llm.licenses import EDGE, GAP, STRETCH, by_word, detect, possible, scan_licenses, signature_rules
from cityblotter.llm.main_text import extract_main_text
from cityblotter.llm.mixing import mix_sources, take_mixture
from cityblotter.llm.near_vectors import near_vectors
from cityblotter.llm.packing import closest_fill, pack_documents
from cityblotter.llm.repeated_text import LENGTH, find_repeated_text, remove_repeated_text, repeated_windows
from cityblotter.llm.repetition import longest_repeats, repetition_rules
from cityblotter.llm.shingle_join import drop_near_copies, shingle_components, signatures
from cityblotter.llm.textarrays import byte_prefix_hashes, span_hashes
from cityblotter.llm.tokens import VOCABULARY, token_prefixes, with_token_budget
from cityblotter.llm.toxicity import drop_toxic, score_severity, train_severity

SCHEMA = "doc_id long, text string, source string, n_bytes long, sign string"  # two extra names that results use too


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: near copies, shared passages, repeated lines, one very long text and odd rows."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdeéß") for _ in range(draw.randint(2, 7)))
    passage = " ".join(word() for _ in range(60))
    out = []
    for i in range(60):
        words = [word() for _ in range(draw.randint(1, 150))]
        text = " ".join(words)
        if i % 5 == 0:
            text = f"{text}\n{passage}\n{text[:40]}"
        out.append((i, text, f"s{i % 4}", i, "x"))
        if i % 6 == 0:
            words[len(words) // 2] = "Changed"
            out.append((100 + i, " ".join(words), "s1", i, "x"))
    long = " ".join(word() for _ in range(9000))
    return [*out, out[3], out[3], (3, "other text under one id", "s1", 0, None), (None, out[0][1], None, 1, "x"), (200, None, "s2", 1, "x"),
            (201, "", None, None, None), (202, " \n\t ", "s2", 1, "x"), (203, long, "s3", 1, "x"), (204, long, "s3", 1, "x")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def found(df, *columns):
    order = lambda row: tuple((x is None, str(x)) for x in row)
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=order)


def same(expected):
    return sorted(expected, key=lambda row: tuple((x is None, str(x)) for x in row))


def smallest_reachable(ids, links):
    group = list(range(len(ids)))
    for _ in ids:
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    return [min((ids[j] for j in range(len(ids)) if group[j] == group[i] and ids[j] is not None), default=None) for i in range(len(ids))]


def shingle_groups(rows):
    """(id, number of shingles, component) of all rows, from comparing every pair."""
    sets = []
    for row in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), row[1] or ""))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and 100 * len(a & b) >= 75 * len(a | b)]
    components = smallest_reachable([r[0] for r in rows], links)
    return same((r[0], len(s), c) for r, s, c in zip(rows, sets, components))


def test_shingle_components_of_large_groups(spark):
    """Made-up texts: many copies of one text, each with some words changed, of which not all pairs are near copies."""
    draw = random.Random(11)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(260):
        words = list(base)
        for at in draw.sample(range(120), draw.randint(1, 6)):
            words[at] = f"x{i}-{at}"
        rows.append((i, " ".join(words), "s", i, "x"))
    expected = shingle_groups(rows)
    assert len({c for _, _, c in map(tuple, expected)}) > 1
    assert found(shingle_components(spark, spark.createDataFrame(rows, SCHEMA)), "doc_id", "n_shingles", "component_id") == expected


def test_repeated_values_are_counted_in_little_memory():
    values = np.random.default_rng(5).integers(0, 2**63, 1_000_000, dtype=np.uint64)
    parts = [values, values[:3], values[:1], np.zeros(0, np.uint64)]
    tracemalloc.start()
    total, value, n = shingle_join._repeated(parts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert total == 1_000_004 and dict(zip(value.tolist(), n.tolist())) == dict(zip(values[:3].tolist(), (3, 2, 2)))
    assert peak < 2 * values.nbytes
    assert [len(x) for x in shingle_join._repeated([values[:0]])[1:]] == [0, 0]


def test_frequent_shingles_of_long_texts(spark, monkeypatch):
    """As many shingles count as frequent as the limit allows, however many rare ones the texts hold."""
    monkeypatch.setattr(shingle_join, "FREQUENT_LIMIT", 4)
    monkeypatch.setattr(shingle_join, "LEAST_FREQUENT", 2)
    rows = [(" ".join(["one two three four five", *(f"w{i}x{k}" for k in range(40))]),) for i in range(3)]
    docs = spark.createDataFrame(rows, "text string").coalesce(1)
    assert len(shingle_join.frequent_shingles(spark, docs, "text", 5)) == 1


@pytest.mark.parametrize("percent", [1, 10, 20, 30, 50, 75])
def test_alike_sets_of_frequent_shingles_share_a_signature(percent):
    draw = np.random.default_rng(percent)
    for _ in range(3000):
        n = int(draw.integers(1, 60))
        both = int(draw.integers(1, n + 1))
        every = draw.permutation(np.unique(draw.integers(0, 1 << 63, 2 * n + 200 // percent, dtype=np.uint64)))
        a, b = np.sort(every[:n]), np.sort(every[n - both:n - both + int(draw.integers(both, len(every) - n + both + 1))])
        shared = len(np.intersect1d(a, b))
        if 100 * shared >= percent * len(np.union1d(a, b)) and (len(a) != len(b) or (a != b).any()):
            assert np.intersect1d(*(signatures(x, x % np.uint64(8) > 0, percent) for x in (a, b))).size, (len(a), len(b), shared)


def test_shingle_components(spark, docs, none, rows):
    assert found(shingle_components(spark, docs), "doc_id", "n_shingles", "component_id") == shingle_groups(rows)
    assert shingle_components(spark, none).count() == 0
    kept = drop_near_copies(spark, docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.select("doc_id").collect()]
    assert {200, 201, 202, 203} <= set(ids) and 204 not in ids and ids.count(3) == 2


def test_repeated_text(spark, docs, none, rows):
    first, expected = {}, []
    texts = [(1 << 62 if r[0] is None else r[0], (r[1] or "").encode()) for r in rows]
    for doc, text in texts:
        for i in range(len(text) - LENGTH + 1):
            s = text[i:i + LENGTH]
            first[s] = min(first.get(s, doc), doc)
    for (doc, text), row in zip(texts, rows):
        gone = bytearray(len(text) + 1)
        for i in range(len(text) - LENGTH + 1):
            if first[text[i:i + LENGTH]] < doc:
                gone[i:i + LENGTH] = b"\1" * LENGTH
        kept = bytes(x for x, g in zip(text, gone) if not g)
        spans = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(text)))
        expected.append((row[0], len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    result = find_repeated_text(spark, docs).withColumn("digest", F.sha2("kept", 256))
    assert found(result, "doc_id", "n_bytes", "n_removed", "n_spans", "digest") == same(expected)
    assert find_repeated_text(spark, none).count() == 0
    cleaned = remove_repeated_text(spark, docs)
    assert cleaned.schema.names == docs.schema.names and cleaned.count() == len(rows)
    assert cleaned.filter("doc_id = 200").first()["text"] is None and cleaned.filter("doc_id = 204").first()["text"] == ""


def test_repeated_text_tells_similar_hashes_apart(spark):
    # Made-up strings of 50 letters whose hashes agree in their lowest 48 bits.
    pairs = [("ybiyhd", "ybjjra"), ("jnxbja", "tsofgd"), ("foroba", "tjdgpb")]
    head = "jlgrghunyzlbcyrvrtgiwpvcrtjhgkuejfnsaumuodis"
    texts = [head + end for pair in pairs for end in pair]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert find_repeated_text(spark, table).agg(F.sum("n_removed")).first()[0] == 0


def test_hashes_of_neighbouring_spans_by_slices():
    prefix, at = byte_prefix_hashes(np.frombuffer(b"some bytes, some bytes", np.uint8)), np.arange(19)
    assert (span_hashes(prefix, slice(19), slice(4, 23)) == span_hashes(prefix, at, at + 4)).all()
    assert (span_hashes(prefix, slice(0, 7), slice(4, 11)) == span_hashes(prefix, slice(12, 19), slice(16, 23))).all()


def test_repeated_windows_sorts_long_common_prefixes():
    data = np.frombuffer((b"a" * 120 + b"b" + b"a" * 90), np.uint8)
    start = np.arange(len(data) - LENGTH + 1)
    doc = start // 60
    strings = [data[i:i + LENGTH].tobytes() for i in start]
    expected = [any(t == s and e < d for t, e in zip(strings, doc)) for s, d in zip(strings, doc)]
    assert repeated_windows(data, start, np.zeros(len(start), np.int64), doc).astype(bool).tolist() == expected


def test_repetition(spark, docs, none, rows):
    draw = random.Random(1)
    word, text = np.array([draw.randint(0, 2) for _ in range(80)]), np.repeat([0, 1, 2], [30, 49, 1])
    for i, n in enumerate(longest_repeats(word, text)):
        end = np.searchsorted(text, text[i], "right")
        common = lambda j: next((k for k in range(100) if max(i, j) + k >= end or word[i + k] != word[j + k]), 0)
        assert n == max((common(j) for j in range(80) if j != i and text[j] == text[i]), default=0)
    result = {r["doc_id"]: r for r in repetition_rules(docs).collect()}
    assert result[200]["n_words"] == 0 and result[200]["base_failed"] and result[203]["kept"]
    assert repetition_rules(none).count() == 0
    lines = docs.limit(1).select(F.lit(1).alias("doc_id"), F.lit("a b c\n \na b c\nx < y\na b c").alias("text"))
    row = repetition_rules(lines).first()
    assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (12, 12, 1, 2, 9)


def test_tokens_and_packing(spark, docs, none, rows):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.expandvars(VOCABULARY))
    ids = [library.encode(r[1] or "", add_special_tokens=False).ids for r in rows]
    counted = with_token_budget(token_prefixes(docs))
    assert found(counted, "doc_id", "n_bytes", "n_tokens", "over_limit") == same(
        (r[0], len((r[1] or "").encode()), len(t), len(t) > 2048) for r, t in zip(rows, ids))
    special = "It's <|endoftext|>x y 12\tz ́e"
    prefixes = token_prefixes(spark.createDataFrame([(1, special)], "doc_id long, text string")).first()["prefix_tokens"]
    ends = [i for i, c in enumerate(special + " ") if c == " "]
    assert prefixes == [len(library.encode(special[:end], add_special_tokens=False).ids) for end in ends]
    pieces = pack_documents(spark, docs)
    expected = []
    for row, t in zip(rows, ids):
        t = np.array([*t, 1], "<u4")
        expected += [(row[0], i, len(t[i:i + 2048]), zlib.crc32(t[i:i + 2048].tobytes()), len(t)) for i in range(0, len(t), 2048)]
    assert found(pieces, "doc_id", "start", "length", "ids_crc32", "doc_tokens") == same(expected)
    by_sequence = {}
    for r in pieces.orderBy("sequence_id", "offset").collect():
        assert r["offset"] == by_sequence.get(r["sequence_id"], 0)
        by_sequence[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(by_sequence.values()) <= 2048 and len(by_sequence) <= sum(by_sequence.values()) // 2048 + 2
    assert token_prefixes(none).count() == pack_documents(spark, none).count() == 0
    assert closest_fill(np.bincount([3, 3, 5, 7, 9], minlength=20), 16) in ({9: 1, 7: 1}, {3: 2, 5: 1}, {7: 1, 9: 1})


def test_word_encoder_keeps_few_words_and_encodes_letters_once(monkeypatch):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.expandvars(VOCABULARY))
    monkeypatch.setattr(tokens, "MAX_KEPT_WORDS", 40)
    encoder = tokens.WordEncoder(VOCABULARY)
    for text in ["Straße straße, STRASSE! œuvre Œuvre ĳs İzmir ŉ µm ªº ǅ ñandú n\u0303 Été", "ΣΑΣ Σας it's don't 3rd a1 naïve,naïve <|endoftext|>x",
                 " ".join(f"{a}{b}é {a}{b}" for a in "abcdefgh" for b in "klmnopq"), "Straße again\n\nit's  "]:
        ends, word, at, ids = encoder.encode(pa.array([text, None]))
        assert [i for w in word for i in ids[at[w]:at[w + 1]].tolist()] == library.encode(text, add_special_tokens=False).ids
        assert ends.tolist() == [0, len(word) - 1, len(word)] and len(encoder.kept) <= 40
    known = len(encoder.kept)
    encoder.encode(pa.array(["again Again AGAIN, again."]))
    assert len(encoder.kept) == known


def test_mixing(spark, docs, none):
    mixed = mix_sources(spark, docs)
    assert found(mixed, "doc_id", "epochs", "size") == found(mix_sources(spark, docs), "doc_id", "epochs", "size")
    total = mixed.agg(F.sum("size")).first()[0]
    sources = mixed.groupBy("source").agg(F.first("target").alias("t"), F.sum("size").alias("s"),
                                          F.sum(F.col("epochs") * F.col("size")).alias("taken")).collect()
    assert abs(sum(r["t"] for r in sources) - total) < 1e-6
    assert all(r["t"] <= 3 * r["s"] + 1e-6 and r["taken"] <= r["t"] + 1e-6 for r in sources)
    taken = take_mixture(spark, docs)
    assert taken.columns == docs.columns and taken.count() == mixed.agg(F.sum("epochs")).first()[0]
    assert mix_sources(spark, none).count() == 0


def test_mixing_leaves_no_gap_that_a_document_fits(spark):
    # Made-up sources: some very long documents among many short ones, and repeated rows.
    draw = random.Random(9)
    sizes = [(i, draw.choice([3000, 2100, 1500, 900]) if i % 20 == 0 else draw.randint(1, 40), f"s{i % 3}") for i in range(900)]
    rows = [(i, "w " * n, source) for i, n, source in sizes]
    mixed = mix_sources(spark, spark.createDataFrame([*rows, *rows[:30]], "doc_id long, text string, source string")).collect()
    assert len(mixed) == 930
    for source in ("s0", "s1", "s2"):
        own = [r for r in mixed if r["source"] == source]
        gap = own[0]["target"] - sum(r["epochs"] * r["size"] for r in own)
        least = min(r["epochs"] for r in own)
        alike = {}
        for r in own:
            if r["epochs"] == least:
                alike[r["doc_id"]] = alike.get(r["doc_id"], 0) + r["size"]
        assert gap >= -1e-6 and (len({r["epochs"] for r in own}) == 1 or min(alike.values()) > gap)


def test_near_vectors(spark):
    draw = np.random.default_rng(2)
    base = draw.normal(size=(12, 8))
    close = np.repeat(base, 6, 0) + draw.normal(size=(72, 8)) * 0.15
    vectors = [(i, v.tolist()) for i, v in enumerate(close)]
    vectors += [(5, vectors[5][1]), (90, vectors[5][1]), (91, None), (92, [0.0] * 8), (93, [float("nan")] + [1.0] * 7),
                (94, [None] + [1.0] * 7), (95, []), (None, vectors[0][1]), (96, [1.0, 2.0])]
    good = [i for i, (_, v) in enumerate(vectors) if v and None not in v and np.isfinite(v).all() and any(v)]
    cosine = lambda a, b: len(a) == len(b) and np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)
    links = [(i, j) for i in good for j in good if i != j and cosine(vectors[i][1], vectors[j][1]) >= 0.95]
    ids = [v[0] for v in vectors]
    expected = same((ids[i], sum(a == i for a, _ in links), c) for i, c in enumerate(smallest_reachable(ids, links)))
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    assert found(near_vectors(spark, table), "vec_id", "n_links", "component_id") == expected
    assert near_vectors(spark, table.limit(0)).count() == 0


def test_toxicity_on_held_out_rows(spark, none):
    # Made-up insults in made-up prose; the second half of the rows has no labels.
    draw = random.Random(3)
    prose = lambda: [draw.choice(["and", "the", "of", "tree", "house", "walk", "river"]) + draw.choice(["", "s", "ly"]) for _ in range(80)]
    texts = [(i, " ".join(prose() + ["blorgface", "snitwit"] * (1 + i % 2) if i % 4 == 0 else prose())) for i in range(400)]
    table = spark.createDataFrame([*texts, (999, None), (None, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(7, None), (None, 1)], "doc_id long, toxic int")
    model = train_severity(table, labels)
    result = {r["doc_id"]: r for r in score_severity(spark, table, model).collect()}
    assert all(result[i]["rejected"] == (i % 4 == 0) for i in range(400)) and not result[999]["rejected"]
    assert drop_toxic(spark, table, model).count() == 302
    assert score_severity(spark, none, train_severity(none, labels)).count() == 0


def test_licenses(spark):
    texts = ["Used UNDER  the-MIT license. under the mit license", "Apache License, Version 2.0", "licensed under the GNU Lesser General Public License",
             "permit license", None, "", "CC BY-NC 4.0"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = found(scan_licenses(table), "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels")
    assert got == [(0, 9, 2, 1, 5, "mit", "mit"), (1, 5, 1, 0, 0, "apache-2", "apache-2"), (2, 8, 0, None, None, "", "lgpl"),
                   (3, 2, 0, None, None, "", ""), (4, 0, 0, None, None, "", ""), (5, 0, 0, None, None, "", ""),
                   (6, 5, 1, 0, 0, "cc-by-nc", "cc-by-nc")]
    assert scan_licenses(table.limit(0)).count() == 0


def test_licenses_need_no_other_words(spark):
    texts = {"Licensed under Creative Commons BY-SA 4.0": "cc-by-sa", "Expat license": "mit", "The PSF license": "python-2",
             "0BSD license": "bsd-0", "GNU Library General Public License 2": "lgpl-2"}
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert found(scan_licenses(table), "doc_id", "labels") == list(enumerate(texts.values()))
    # One made-up match of each alternative of each rule: the choice by words must not change what is detected.
    rules = signature_rules()
    index = by_word([r[-1] for r in rules])
    for _, label, pattern, _, _ in rules:
        for text in samples(pattern.pattern):
            assert pattern.search(text), (label, text)
            assert detect(text, [rules[k] for k in possible(text, index)]) == detect(text, rules), (label, text)


def test_licenses_by_short_names_addresses_and_texts(spark):
    texts = {"Released as GPLv3.": "gpl-3", "It is GNU GPL software": "gpl", "LGPL 2.1 or later": "lgpl-2.1", "AGPL-3.0": "agpl-3",
             "GNU General Public License v3": "gpl-3", "Creative Commons Attribution-ShareAlike 4.0": "cc-by-sa",
             "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License": "cc-by-nc-nd",
             "see https://creativecommons.org/licenses/by-nc-sa/3.0/": "cc-by-nc-sa",
             "http://www.gnu.org/licenses/old-licenses/gpl-2.0.html": "gpl-2", "https://www.gnu.org/licenses/": "",
             "http://www.apache.org/licenses/LICENSE-2.0": "apache-2", "MPL 2.0": "mpl-2",
             "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
             "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
             "# Redistribution and use in source and binary\n# forms are permitted. Neither the name of X nor of others may be used"
             " to endorse or promote products derived from this software": "bsd-3",
             "The committee sent commercial attribution reports by post": ""}
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert found(scan_licenses(table), "doc_id", "labels") == same(enumerate(texts.values()))


def samples(pattern):
    """Texts that a pattern matches: each alternative once, without its optional parts."""
    pattern = pattern.replace(EDGE[1] + STRETCH + EDGE[0], b" other words ").replace(GAP, b" ").removeprefix(EDGE[0]).removesuffix(EDGE[1]).decode()
    todo = [pattern]
    while todo:
        text = todo.pop()
        if group := re.search(r"\(\?:([^()]*)\)(\??)", text):
            todo += [text[:group.start()] + part + text[group.end():] for part in ([""] if group[2] else group[1].split("|"))]
        else:
            text = re.sub(r"\[[^]]*\]\*|[a-z]\?", "", text)
            yield re.sub(r"\[(.)[^]]*\]", r"\1", text).replace("\\d", "4").encode()


def test_main_text(spark):
    # Made-up page.
    page = ("<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav><div class='cookie-notice'>We use"
            " cookies</div><article><h1>A &amp; B</h1><p>First <b>bold</b>\n text<br>here.<p>Yes.</p><div class=ad>Buy this</div>"
            "<script>x('</p>')</script></article><div id=comments><p>Nice article, thank you all</p></div><footer>&copy; Me</footer>")
    table = spark.createDataFrame([(1, "u", page), (2, None, None), (None, "v", "")], "page_id long, url string, html string")
    text = "A & B\n\nFirst bold text here.\n\nYes."
    assert found(extract_main_text(table), "page_id", "text", "n_chars") == [(1, text, len(text)), (2, "", 0), (None, "", 0)]
    assert extract_main_text(table.limit(0)).count() == 0


def test_main_text_inside_layouts(spark):
    # Made-up pages: the same article in layouts whose names or tags also occur on boilerplate.
    story = "The river rose by two metres in the night and the old bridge was closed to all traffic until the morning."
    body = f"<h1>High water</h1><p>{story}</p><p>{story[::-1]}</p>"
    menu, foot = "<div class=sidebar><p>More of our stories for you</p></div>", "<footer>All rights reserved by the paper</footer>"
    remarks = "<div id=comments>" + f"<article class=comment-body><p>I saw it too. {story}</p></article>" * 5 + "</div>"
    pages = [f"<body><div class='container with-sidebar'>{menu}<article>{body}</article></div>{foot}",
             f"<body><div class='content no-sidebar'>{body}</div>{foot}",
             f"<body><form id=aspnetForm action=x><div class=top>{menu}</div><div class=text>{body}</div>{foot}</form>",
             f"<body><form><div class=layout-sidebar-right><main>{body}</main>{menu}</div></form>{remarks}{foot}",
             f"<body><div class=sidebar-layout><article>{body}</article>{remarks}{menu}</div>{foot}",
             f"<body><div class=page-header-fixed><div class=text>{body}</div>{menu}</div>{remarks}{foot}",
             f"<body><main><div class='elementor-widget elementor-widget-text'>{body}</div></main>{foot}"]
    table = spark.createDataFrame([(i, "u", page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    texts = {row["page_id"]: row["text"].split("\n\n") for row in extract_main_text(table).collect()}
    for i in range(len(pages)):
        assert texts[i][-2:] == [story, story[::-1]] and texts[i][:-2] in ([], ["High water"]), (i, texts[i])


def test_signatures_inside_others_by_definition():
    rules = signature_rules()
    rng = random.Random(1)
    words = "mit license under the apache license version 2 0 gnu general public license v3 cc by nc 4 0 bsd licensed lgpl".split()
    for _ in range(40):
        text = " ".join(rng.choice(words) for _ in range(120)).encode()
        matches = sorted((-priority, m.start() - m.end(), m.start(), m.end(), label, certainty)
                         for priority, label, pattern, certainty, _ in rules for m in pattern.finditer(text))
        kept = []
        for _, _, start, end, label, certainty in sorted(matches, key=lambda m: m[:4]):
            if not any(a <= start and end <= b for a, b, _, _ in kept):
                kept.append((start, end, label, certainty))
        assert [k[:2] for k in detect(text, rules)] == [k[:2] for k in kept]


@pytest.mark.parametrize("layout", ['class="widget Blog"', 'class="newsletter"', 'class="share content"', 'id="notice"', 'id="page"'])
def test_articles_in_layouts_named_like_small_parts(spark, layout):
    english = ["The harbour council met on Tuesday to discuss the new ferry line that will link both shores from next spring on.",
               "Most residents welcomed the plan, although some worry about the noise and the traffic near the old pier."]
    chinese = ["市议会星期二开会讨论新的渡轮航线，这条航线明年春天起将连接两岸。" * 3, "大多数居民欢迎这个计划，但也有人担心旧码头附近的噪音和交通。" * 3]
    page = "<body><nav><a href=/>Home</a></nav><div %s>%s</div><div class=notice>We moved.</div><footer>Copyright</footer></body>"
    rows = [(i, "", page % (layout, "".join(f"<p>{p}</p>" for p in text))) for i, text in enumerate((english, chinese))]
    # Tags that are never closed, and end tags of none that is open: time must not grow with the square of their number.
    rows.append((2, "", "<div><p>word <b>x</b></i></em></u> " * 20_000))
    got = found(extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")), "page_id", "text")
    assert got[:2] == [(0, "\n\n".join(english)), (1, "\n\n".join(chinese))]


def test_vector_tiles_are_compared_without_shuffling_them(spark, monkeypatch):
    from cityblotter.llm import near_vectors as module

    plans = {}

    def noted(session, df, purpose):
        plans[purpose] = df._jdf.queryExecution().executedPlan().toString()
        return materialize(session, df, purpose)

    materialize = module.materialize
    monkeypatch.setattr(module, "materialize", noted)
    rows = spark.createDataFrame([(i, [1.0, i / 100]) for i in range(4)] + [(9, [-1.0, 0.0])], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in module.near_vectors(spark, rows).collect()}
    assert found == {0: (3, 0), 1: (3, 0), 2: (3, 0), 3: (3, 0), 9: (0, 9)}
    assert "Exchange" not in plans["vector-links"]
