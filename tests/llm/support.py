"""Small synthetic corpora and reference implementations for testing the operators."""

import random
import re
import string
from itertools import combinations

import duckdb
import pyarrow as pa
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row text_key words template start end score shard node anchor runs cut kept n_rows _salt
    n_words n_removed matches window label verdict size
""".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünï çödé 𝒳 \x00 x y",
    "z" * 5000,
]
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark, rows, partitions=3):
    """Build a DataFrame from (doc_id, text) rows or texts, with columns to test name collisions."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array([text for _, text in rows], pa.string()),
        }
    )
    docs = spark.createDataFrame(table).coalesce(partitions)
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def random_text(seed, n_words, vocab_size=10**6):
    """Generate a text of random lower-case words."""
    rng = random.Random(seed)
    numbers = (str(rng.randrange(vocab_size)) for _ in range(n_words))
    return " ".join(numbers).translate(str.maketrans(string.digits, "aeioubdkqz"))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_shingles(text, length=5):
    words = split_words((text or "").translate(_ASCII_LOWER))
    starts = range(max(len(words) - length + 1, bool(words)))
    return {tuple(words[start : start + length]) for start in starts}


def find_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[a], components[a]))
    return {node: min(component) for node, component in components.items()}


def near_duplicate_components(texts, threshold_pct):
    """Group a dict of texts into connected components by all-pairs Jaccard similarity."""
    shingles = {doc_id: make_shingles(text) for doc_id, text in texts.items()}
    edges = (
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap
        >= threshold_pct * (len(shingles[a]) + len(shingles[b]) - overlap)
    )
    return find_components(shingles, edges)


def deduplicate_words(rows, length):
    """Yield (doc_id, words), dropping words in n-grams that also occur under a smaller doc_id."""
    min_doc_ids = {}
    tokenized = [(doc_id, split_words(text)) for doc_id, text in rows]
    for doc_id, words in tokenized:
        for start in range(len(words) - length + 1):
            ngram = tuple(words[start : start + length])
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    for doc_id, words in tokenized:
        removed = set()
        for start in range(len(words) - length + 1):
            if min_doc_ids[tuple(words[start : start + length])] < doc_id:
                removed.update(range(start, start + length))
        yield doc_id, [word for index, word in enumerate(words) if index not in removed]


def assert_matches_sql(result, sql, data_dir):
    """Assert that the result matches the DuckDB query on its columns, ignoring row order."""
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "conversations"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    expected = connection.sql(sql)
    assert sorted(map(tuple, result.select(expected.columns).collect())) == sorted(
        expected.fetchall()
    )


def assert_native(result):
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
