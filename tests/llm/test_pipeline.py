"""The whole pipeline over a small table. Texts and labels are made up for the test."""

import random
from collections import defaultdict

import corpus_pipeline


def test_from_documents_to_sequences(spark, scratch):
    draw = random.Random(8)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(draw.randint(3, 8)))
    text = lambda *more: " ".join([*(word() for _ in range(120)), *more])
    clean = {i: text() for i in range(60)}
    toxic = {i: text("vilest", "scumbags", "vilest", "idiots") for i in range(100, 140)}
    copies = {200: clean[0], 201: clean[0], 202: clean[1].replace(clean[1].split()[60], "changed")}
    passage = " ".join(word() for _ in range(80))
    shared = {300: f"{text()} {passage} {text()}", 301: f"{text()} {passage} {text()}"}
    rows = [(i, t, "en", "web", 5, "x") for i, t in (clean | toxic | copies | shared).items()]
    rows += [(400, None, None, "web", None, None), (401, "", "en", "web", 0, "x"), rows[5]]
    # ``component_id`` is a name that a stage uses itself.
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, component_id string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in [*clean, *shared, *toxic]], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{scratch}/labels.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()
    kept = {r.doc_id for r in pieces}
    assert not kept & set(toxic)
    assert not kept & set(copies)
    assert sorted((set(clean) | set(shared)) - kept) == []
    tokens = {r.doc_id: r.doc_tokens for r in pieces}
    assert tokens[301] < 0.85 * tokens[300]  # the passage stays in the first document only
    sequences = defaultdict(list)
    for r in pieces:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
