"""The corpus pipeline's stages on made-up rows, odd ones included."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline


def prose(seed: int, n_words: int = 120) -> str:
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices("abcdefghij", k=5)) for _ in range(n_words))


def test_one_of_each_group_of_near_copies_stays_whatever_its_id(spark):
    base = prose(1)
    rows = [
        (1, base),
        (2, base + " more"),
        (2, prose(2)),  # an id that two texts have
        (3, prose(3)),
        (3, prose(3)),
        (None, prose(4)),
        (None, prose(5)),
        (None, prose(5) + " more"),
        (None, base),
        (7, None),
        (8, ""),
    ]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component_id string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    texts = [(r["text"] or "").removesuffix(" more") for r in kept.collect()]
    assert sorted(texts) == sorted(["", "", base, prose(2), prose(3), prose(4), prose(5)])


@pytest.fixture()
def tables(spark, workdir):
    spark.createDataFrame([(1, prose(6, 40))], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    spark.createDataFrame([(1, 0), (None, None)], "doc_id long, toxic int").write.parquet(f"{workdir}/labels.parquet")
    return workdir


def test_clean_documents_pass_all_stages_and_leaks_do_not(spark, tables):
    rows = [(i, prose(i), None) for i in range(10, 20)] + [(1, prose(7) + " " + prose(6, 40), None), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    docs.write.parquet(f"{tables}/documents.parquet")
    packed = corpus_pipeline.run(spark, tables)
    assert sorted(r["doc_id"] for r in packed.collect()) == list(range(10, 20))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), tables).count() == 0
