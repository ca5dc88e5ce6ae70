"""Small test corpora. All texts, names, addresses and numbers are synthetic."""

import random
import re
from collections import Counter

from bankaudit.operators.frames import create_local_df

SYLLABLES = ["ka", "lo", "mi", "nu", "pe", "ra", "só", "ti", "Vu", "zé"]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    "row_hash",
    "doc",
    "hash",
    "spans",
    "dropped",
    "fingerprint",
    "found",
    "score",
    "length",
    "word",
    "a.b",
]


def generate_text(num_words, seed):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_documents():
    """Return rows covering nulls, empty and very long texts, a very long word, and duplicate texts, rows and ids."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\x0b\x0c "),
        (904, "one"),
        (None, f"{generate_text(60, 'unnamed')}\n{generate_text(5, 'line')}"),
        (None, None),
        (905, generate_text(40_000, "long")),
        (906, "xé" * 30_000),
        (907, generate_text(50, "twice")),
        (907, generate_text(50, "twice")),
        (908, generate_text(50, "first")),
        (908, f"{generate_text(50, 'second')}\n{generate_text(5, 'line')}"),
        (-909, "İSTANBUL ΣΊΣΥΦΟΣ no\xa0break é ́x 😀 nul\x00 漢字 end\n"),
        (2**62, generate_text(50, "first")),
    ]


def documents(spark, rows, partitions=3):
    """Build a DataFrame from (id, text) rows, with extra columns to expose column name collisions."""
    schema = ", ".join(
        [
            "doc_id long",
            "text string",
            *(f"`{name}` string" for name in CONFLICTING_COLUMN_NAMES),
        ]
    )
    return create_local_df(
        spark, [(*row, *CONFLICTING_COLUMN_NAMES[:-1], None) for row in rows], schema
    ).coalesce(partitions)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def collect_row_counts(df, *columns):
    return Counter(map(tuple, df.select(*columns).collect()))


def components(num_nodes, has_edge):
    """Return each node's connected component as a set, in the graph defined by `has_edge(a, b)`."""
    node_components = [{node} for node in range(num_nodes)]
    for a in range(num_nodes):
        for b in range(a):
            if node_components[a] is not node_components[b] and has_edge(a, b):
                merged = node_components[a] | node_components[b]
                node_components = [
                    merged if node in merged else component
                    for node, component in enumerate(node_components)
                ]
    return node_components


def get_min_id(ids):
    return min((row_id for row_id in ids if row_id is not None), default=None)
