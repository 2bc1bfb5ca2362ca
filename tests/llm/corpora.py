"""Small test corpora. All text is synthetic."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import make_arrow_table, make_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "\x00",
    "a\x00 a a\x00\x00",
    "no\u00a0break\u0085next\u2028line \x1c\x1f",
    "caf\u00e9 cafe\u0301 \u00c9T\u00c9 \u0130stanbul \u039f\u0394\u039f\u03a3 \u212a",
    "\ufeff\u4f60\u597d \U0001f600\U0001f600 ok",
    "same line\nsame line\n \n \nsame line\r\nsame line",
    "w" * 3000,
    "echo " * 3000,
]
# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "kept size key rule verdict host path score count chosen version doc stretches epoch weight "
    "n_words secrets detections vector original copies depth tie slice a.b"
).split()
_SYLLABLES = "ka lo mi ter an shu el or ve din pa ru".split()
_VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ("", *_SYLLABLES)
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def random_text(seed, n_words):
    return " ".join(random.Random(seed).choices(_VOCABULARY, k=n_words))


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_labelled_text(seed):
    """Return ``(text, quality, toxic)``: usually clean, else low quality or with a fake insult."""
    rng = random.Random(seed)
    words = random_text(seed, rng.randrange(30, 150)).split()
    if seed % 8 == 0:
        return " ".join(word + rng.choice(["###", "$$$"]) for word in words), 0, 0
    if seed % 8 == 1:
        return " ".join(word for word in words[:4] for _ in range(20)), 0, 0
    if seed % 8 == 2:
        words.insert(rng.randrange(len(words)), rng.choice(["grumpkin", "snarkle"]))
        return " ".join(words), 1, 1
    return " ".join(words), 1, 0


def with_conflicting_columns(df):
    return df.select("*", *(F.lit("noise").alias(name) for name in CONFLICTING_COLUMNS))


def make_documents_df(spark, rows):
    """Build a ``doc_id``/``text`` DataFrame with extra columns to catch column name collisions."""
    return with_conflicting_columns(make_df(spark, rows, "doc_id bigint, text string"))


def write_corpus(output_dir, **tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def reference_components(nodes, edges):
    """Compute connected components by minimum-label propagation."""
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
