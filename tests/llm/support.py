"""Synthetic test documents and pure-Python reference implementations of the operators."""

import random
import re
import string
from collections.abc import Hashable, Iterable, Mapping
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lintel.llm.tables import SCHEMAS
from lintel.sources.tables import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "ONE two",
    "one  TWO\n",
    "Über\xa0straße \u2003 É é 語言 🙂\u0085 \x00 \x1c",
    "it's  they'll\n\n 'd <|endoftext|> #*$%&|<> 12,5  ",
    "same line\nsame line\r\nsame line\n \n \nsame line",
    "x" * 20_000,
]
# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = "_row _block _key _complement id root slot place spans cut member given copies rate identity a.b".split()

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(_ASCII_LOWERCASE_TABLE))


def generate_text(
    rng: random.Random, n_words: int, alphabet: str = "aeioulnrst"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def make_documents_df(spark, texts: Iterable[str | None | dict]) -> DataFrame:
    """Create one document per text, with IDs starting at 0. Pass a dict to set other columns too."""
    rows = [text if isinstance(text, dict) else {"text": text} for text in texts]
    rows_with_defaults = (
        {"doc_id": doc_id, "lang": "en", "n_chars": len(row["text"] or "")} | row
        for doc_id, row in enumerate(rows)
    )
    return create_local_df(spark, rows_with_defaults, SCHEMAS["documents"])


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CLASHING_COLUMNS})


def preserves_clashing_columns(rows: list[dict]) -> bool:
    return all(row[name] == "mine" for row in rows for name in CLASHING_COLUMNS)


def get_shingles(text: str | None, size: int) -> set[tuple]:
    words = split_lowercase_words(text)
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    roots = {node: node for node in nodes}
    for edge in edges:
        min_root, max_root = sorted(roots[node] for node in edge)
        if min_root != max_root:
            roots = {
                node: min_root if root == max_root else root
                for node, root in roots.items()
            }
    return roots


def classes_of(sets: Mapping[Hashable, set], threshold_percent: int) -> dict:
    """Cluster the sets by all-pairs Jaccard similarity and map each key to its component root."""
    pairs = combinations(sets.items(), 2)
    return find_connected_components(
        sets,
        (
            (a, b)
            for (a, x), (b, y) in pairs
            if x and 100 * len(x & y) >= threshold_percent * len(x | y)
        ),
    )
