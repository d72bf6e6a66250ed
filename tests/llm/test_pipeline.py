"""The whole corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_takes_effect(spark):
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefghij", k=draw.randrange(2, 9))) for _ in range(3000)]
    texts = [" ".join(draw.choices(words, k=120)) for _ in range(60)]
    texts[1] = texts[0] + " more"  # near copy of the first
    texts[2] = texts[0]
    texts[3] = "too short"
    texts[4] = None
    texts[5] = " ".join(words[:10] * 12)  # repeats itself
    texts[6] += " write to someone@example.org"
    rows = [(i, t, "en" if i % 2 else "de", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    folder = tempfile.mkdtemp(prefix="rosterlab-corpus-")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_near_duplicates(spark, corpus_pipeline.drop_poor_documents(spark, docs, folder), folder)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, *range(6, 60)]
    masked = {r.doc_id: r.text for r in corpus_pipeline.mask_personal_data(spark, kept, folder).collect()}
    assert masked[6].endswith("write to [EMAIL]")

    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} <= {0, *range(6, 60)}
    room: dict[int, int] = {}
    for row in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == room.get(row.sequence_id, 0)
        room[row.sequence_id] = row.offset + row.length
    assert max(room.values()) <= 2048
