"""Small test corpora and pure-Python helpers. All texts and languages are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.ragged import Ragged
from tests.support.builders import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": ["th", "er", "ing", "on", "st", "wh", "ed", "ly"],
    "bb": ["sch", "ung", "keit", "ü", "pf", "ge", "ach", "zu"],
    "cc": ["ción", "ñ", "ado", "que", "ja", "ll", "os", "í"],
    "dd": ["про", "ст", "ов", "ни", "ка", "щи", "ть", "ый"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "Same words",
    "same  WORDS\n",
    "12 34 !?",
    "a\0b\xa0c d É😀",
    "x",
]

# Names that collide with the operators' output and internal columns.
CONFLICTING_COLUMNS = [
    "id",
    "score",
    "size",
    "key",
    "count",
    "word",
    "label",
    "n_tokens",
    "host",
    "site",
    "epoch",
    "_input",
]


def generate_prose(seed: int, num_words: int = 80, lang: str = "aa") -> str:
    rng = random.Random(f"{seed}/{lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_docs_df(texts: Iterable[str | None]) -> DataFrame:
    return make_df("doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, "with.dot"]}
    )


def preserves_input_columns(result: DataFrame, *replaced_columns: str) -> bool:
    row = result.first()
    is_preserved = all(
        row[name] == "mine"
        for name in [*CONFLICTING_COLUMNS, "with.dot"]
        if name not in replaced_columns
    )
    return is_preserved and len(set(result.columns)) == len(result.columns)


def collect_sorted_by_id(result: DataFrame, *columns: str) -> list:
    """Collect ``columns`` sorted by the first column of ``result``: scalars for one column, tuples for several."""
    rows = sorted(
        result.select(result.columns[0], *columns).collect(), key=lambda row: row[0]
    )
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]


def make_ragged_texts(texts: Sequence[str]) -> Ragged:
    return Ragged.of([text.encode() for text in texts], np.uint8)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}
