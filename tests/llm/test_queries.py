"""Tests for the corpus jobs on the sample tables."""

import html
import re
import zlib
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from limnostar.llm import queries
from limnostar.llm.__main__ import JOBS, main
from limnostar.sql_files import duckdb_sql
from tests.llm.corpora import COLLIDING_COLUMN_NAMES, words_of
from tests.llm.test_suffix_dedup import brute_force_dedup
from tests.support import assert_matches_sql, read_parquet_rows, collect_tuples


def read_document_texts(data_dir):
    return {
        row["doc_id"]: row["text"] for row in read_parquet_rows(data_dir, "documents")
    }


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    """Synthetic six-row tables with nulls, duplicates, invalid UTF-8 and colliding column names."""
    ids = [0, 0, None, 20, 3, 4]
    raw_texts = [b"<article>one two"] * 2 + [
        b"no id",
        None,
        b"",
        b"<main>caf\xe9 \xff 7" * 40,
    ]
    texts = pa.array(raw_texts).view(pa.string())
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "source": ["a", "a", None, None, "", "b"],
        },
        "labels": {"doc_id": ids, "quality": [1, 1, 0, None, 0, 1]},
        "benchmark": {"item_id": ids, "text": texts},
        "pages": {
            "page_id": ids,
            "url": [None, *"abcde"],
            "html": texts,
            "text": texts,
        },
        "embeddings": {
            "vec_id": ids,
            "embedding": [[1.0], [1.0], None, [2.0], [], [0.5, 1e30]],
        },
    }
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    for name, columns in tables.items():
        extra_columns = dict.fromkeys(
            [*COLLIDING_COLUMN_NAMES, "vector", "target", "shard"], ["extra"] * 6
        )
        pq.write_table(pa.table(columns | extra_columns), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("job", JOBS)
def test_jobs_return_all_rows_for_edge_case_tables(spark, odd_corpus, output, job):
    job(spark, odd_corpus).write.parquet(output)
    assert pq.read_table(output).num_rows == 6


@pytest.mark.parametrize(
    "name", ["repeated_passages", "near_duplicates", "nearest_vectors"]
)
def test_jobs_match_reference_sql(spark, medium_data, name):
    result_df = getattr(queries, name)(spark, medium_data)
    assert assert_matches_sql(result_df, medium_data, duckdb_sql(name)) > 0


def test_repeated_bytes_matches_brute_force(spark, small_data):
    expected = [
        (doc_id, size, n_removed, len(spans), sha256(deduped).hexdigest())
        for doc_id, (size, n_removed, spans, deduped) in brute_force_dedup(
            read_document_texts(small_data), 100
        ).items()
    ]
    assert sorted(collect_tuples(queries.repeated_bytes(spark, small_data))) == expected


def test_flags_only_documents_with_benchmark_overlap(spark, medium_data):
    def extract_ngrams(text, n):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(n))))

    def find_overlapping_doc_ids(n):
        items = read_parquet_rows(medium_data, "benchmark")
        benchmark_ngrams = set().union(
            *(extract_ngrams(item["text"], n) for item in items)
        )
        return {
            doc_id
            for doc_id, text in read_document_texts(medium_data).items()
            if extract_ngrams(text, n) & benchmark_ngrams
        }

    flags = queries.contaminated_documents(spark, medium_data).collect()
    assert (
        set()
        < find_overlapping_doc_ids(13)
        <= {row.doc_id for row in flags if row.contaminated}
        <= find_overlapping_doc_ids(8)
    )


def test_shards_are_balanced(spark, medium_data):
    texts = read_document_texts(medium_data)
    loads = Counter()
    for row in queries.balanced_shards(spark, medium_data).collect():
        assert row.text_crc32 == zlib.crc32(texts.pop(row.doc_id).encode())
        loads[row.shard] += row.size
    assert not texts and sorted(loads) == list(range(24))
    assert max(loads.values()) < 1.01 * min(loads.values())


def test_pseudonymizes_phone_numbers_ips_and_emails(spark, medium_data):
    texts = read_document_texts(medium_data)
    n_found = 0
    for row in queries.pseudonymous_documents(spark, medium_data).collect():
        pii_values = re.findall(
            r"\(\d{3}\) \d{3}-\d{4}|\d+(?:\.\d+){3}|\S+@\S+", texts[row.doc_id]
        )
        assert not any(value in row.text for value in pii_values)
        assert (row.text == texts[row.doc_id]) == (row.n_replaced == 0)
        n_found += len(pii_values)
    assert n_found > 20


def test_main_texts_extracts_article_content(spark, medium_data):
    expected = {}
    for page in read_parquet_rows(medium_data, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (html.unescape(part).split() for part in re.split("<[^>]*>", article))
        expected[page["page_id"]] = "\n".join(
            " ".join(words) for words in blocks if words
        )
    rows = queries.main_texts(spark, medium_data).collect()
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)


def test_source_mix_upsamples_to_150_percent_of_word_count(spark, medium_data):
    word_counts = {
        doc_id: len(words_of(text))
        for doc_id, text in read_document_texts(medium_data).items()
    }
    rows = queries.source_mix(spark, medium_data).collect()
    assert {row.doc_id: row.size for row in rows} == word_counts
    assert sum(row.taken for row in rows) == pytest.approx(
        1.5 * sum(word_counts.values()), rel=0.01
    )


def test_quality_classifier_performance_on_held_out_labels(spark, medium_data):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_scores(spark, medium_data).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in rows_by_id.items()
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows_by_id.values())
    confusion_matrix = Counter(
        (label["quality"], rows_by_id[label["doc_id"]].predicted)
        for label in read_parquet_rows(medium_data, "labels")
        if rows_by_id[label["doc_id"]].held_out
    )
    assert (
        confusion_matrix[1, 1] >= 20 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > confusion_matrix[0, 1]
    )


def test_held_out_labels_do_not_leak_into_scores(spark, small_data, tmp_path):
    labels = pq.read_table(f"{small_data}/labels.parquet")
    flipped = [
        (
            row | {"quality": 1 - row["quality"]}
            if zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0
            else row
        )
        for row in labels.to_pylist()
    ]
    pq.write_table(
        labels.from_pylist(flipped, labels.schema), tmp_path / "labels.parquet"
    )
    pq.write_table(
        pq.read_table(f"{small_data}/documents.parquet"), tmp_path / "documents.parquet"
    )
    before_df, after_df = (
        queries.quality_scores(spark, str(data_dir))
        for data_dir in (small_data, tmp_path)
    )
    assert sorted(collect_tuples(before_df)) == sorted(collect_tuples(after_df))


def test_cli_writes_job_output(spark, small_data, output):
    main(["pseudonymous_documents", small_data, output])
    assert pq.read_table(output).num_rows == len(read_document_texts(small_data))
