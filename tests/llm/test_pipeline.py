"""End-to-end pipeline tests on a synthetic corpus with known defects and edge cases."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from limnostar.sources.scratch import materialize
from limnostar.sources.tables import read_table
from tests.llm.corpora import (
    COLLIDING_COLUMN_NAMES,
    mutate_words,
    generate_random_words,
)

GOOD, POOR = range(200), range(200, 300)
COPY, NEAR_COPY, LEAK, LONG = range(300, 304)


def write_corpus(data_dir, n_rows=None):
    rng = random.Random(8)
    words = {
        doc_id: generate_random_words(rng, rng.choice([60, 200, 2000]), 10**6)
        for doc_id in GOOD
    }
    passage = generate_random_words(rng, 30, 10**6)
    words |= {doc_id: ["BUY!!", "NOW$$"] * rng.randrange(20) for doc_id in POOR}
    words |= {COPY: words[3], NEAR_COPY: mutate_words(rng, words[4], 1)}
    words[LEAK] = generate_random_words(rng, 90, 10**6) + mutate_words(rng, passage, 2)
    words |= {
        LONG: generate_random_words(rng, 30_000, 10**6),
        None: generate_random_words(rng, 80, 10**6),
    }
    documents = [
        {
            "doc_id": doc_id,
            "text": " ".join(words[doc_id]) or rng.choice(["", None]),
            "source": rng.choice(["a", "b", "b", None]),
            **dict.fromkeys(COLLIDING_COLUMN_NAMES, "extra"),
        }
        for doc_id in [*words, 0]
    ]
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id in GOOD)} for doc_id in [*GOOD, *POOR]
    ]
    benchmark = [{"item_id": 1, "text": " ".join(passage)}]
    for name, rows in {
        "documents": documents,
        "labels": labels,
        "benchmark": benchmark,
    }.items():
        pq.write_table(
            pa.Table.from_pylist(rows)[:n_rows], f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    documents_df = read_table(spark, data_dir, "documents")
    columns = documents_df.columns
    id_counts = []
    n_words = []
    for _, stage in corpus_pipeline.STAGES:
        assert documents_df.columns == columns
        documents_df = materialize(stage(spark, documents_df, data_dir))
        rows = documents_df.collect()
        id_counts.append(Counter(row.doc_id for row in rows))
        n_words.append(sum(len(row.text.split()) for row in rows))

    filtered, deduplicated, decontaminated, mixed, sharded = id_counts
    assert filtered == Counter([*GOOD, 0, None, COPY, NEAR_COPY, LEAK, LONG])
    assert filtered - deduplicated == Counter([COPY, NEAR_COPY])
    assert deduplicated - decontaminated == Counter([LEAK])
    assert mixed <= decontaminated + decontaminated and n_words[3] == pytest.approx(
        1.5 * n_words[2], rel=0.1
    )
    assert sharded == mixed and documents_df.columns == [*columns, "shard", "slot"]
    assert len({(row.shard, row.slot) for row in rows}) == len(rows)
    assert len({(row.text, row.shard) for row in rows}) == len(
        {row.text for row in rows}
    )


def test_handles_empty_inputs(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, n_rows=0)).count() == 0
