"""Helpers for building small synthetic test corpora."""

import random
import re

import pyarrow as pa
from pyspark.sql.functions import lit

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = "size group home pack start data row row_key draw score component_id unwanted_id _salt".split()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_random_words(rng, n_words, vocabulary=5000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def mutate_words(rng, words, n_changes):
    words = list(words)
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"x{rng.randrange(10**9)}"
    return words


def create_text_df(spark, rows, id_col="doc_id"):
    """Create a three-partition DataFrame of (id, text) rows, with extra columns to test name collisions."""
    schema = pa.schema([(id_col, pa.int64()), ("text", pa.string())])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = dict.fromkeys(COLLIDING_COLUMN_NAMES, lit("extra"))
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def generate_overlapping_corpus(seed, unit):
    """Return texts keyed by ID that share passages of about ``unit`` words, including edge cases."""
    rng = random.Random(seed)
    passages = [
        generate_random_words(rng, rng.randint(unit - 2, 4 * unit)) for _ in range(12)
    ]
    texts = []
    for _ in range(120):
        words = []
        for passage in [*rng.sample(passages, 2), passages[0]]:
            start = rng.choice([0, rng.randrange(len(passage))])
            words += (
                generate_random_words(rng, rng.randrange(unit))
                + mutate_words(rng, passage, start % 2)[start:]
            )
        texts.append(
            "".join(word + rng.choice([" "] * 40 + ["\n", " \t"]) for word in words)
        )
    long_doc = generate_random_words(rng, 12_000)
    texts += [
        " ".join(long_doc),
        " ".join(mutate_words(rng, long_doc, 20)),
        *[" ".join(passages[1] * 3)] * 40,
    ]
    texts += [
        " ".join(generate_random_words(rng, 30 * unit, vocabulary=2)) for _ in range(4)
    ]
    texts += ["a " * 5000, "a " * unit, "ñé € " * 3 * unit, "x ñé € " * 3 * unit]
    texts += ["\0" * 300, "\0" * 150 + "\1", "z" * 20_000, None, "", " \n", None]
    return dict(zip(rng.sample(range(-(2**62), 2**62 - 1), len(texts)), texts))
