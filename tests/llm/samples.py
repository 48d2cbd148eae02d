"""Small test tables for the corpus operators. All text is synthetic."""

import random
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.sources.literals import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "Two words",
    "It's  we'll've\n\n  I'M   'tis 3.14 1,000!!  ",
    "naïve É́ ΟΔΟΣ İ ß 漢字かな 🙂👩‍🚀 a  b  　c \x1c d\x85 e\x00f J̌",
    "a  <|endoftext|> b<|endoftext|><|endoftext|>\n<|ENDOFTEXT|> <|startoftext|>x <|endof",
    "a" * 5000 + " " + "ab" * 3000 + "=" * 999,
    "the same line\nthe same line\n \n \nthe same line\r\nx y z x y z x y z # <*>",
]
# Names that operators use for intermediate or output columns.
COLLIDING_COLUMN_NAMES = (
    "ids row key piece node cell tie site lane turn lines score kept trusted start length rank size offset high low"
    " payload sha1 first_id text_hash removed component_id sequence_id verdict prediction content copies"
    " traits fold groups link_a count block before"
).split()

SYLLABLES = {
    "aa": "ta ko mi su ra no ki ya to wa".split(),
    "bb": "str ung sch lich keit ber ach zw ö pf".split(),
    "cc": "eau ré oi ment ç è ou ier aux é".split(),
    "dd": "да не по ст ов ен ко ра ли ть".split(),
}


def prose(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate random text in a synthetic language, with one to four syllables per word."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def table(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with three partitions, adding extra columns to expose column name collisions in operators."""
    column_names = [column.split()[0] for column in ddl.split(", ")]
    df = create_literal_df(
        spark, ddl, [dict(zip(column_names, row)) for row in rows]
    ).repartition(3)
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in COLLIDING_COLUMN_NAMES
            if name not in column_names
        }
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, "doc_id long, text string, lang string", rows)


def make_edge_case_documents(long_text_words: int = 30_000) -> list[tuple]:
    """Return rows for the edge-case texts and a very long text, followed by a duplicate row and one with a null ID."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, prose(0, long_text_words)]))
    return [*rows, rows[5], (None, "a text without an id")]


def brute_force_components[T: Hashable](
    nodes: Sequence[T], has_edge: Callable[[T, T], bool]
) -> dict[T, T]:
    """Map each node to the smallest node in its connected component by checking all pairs."""
    components = {node: {node} for node in nodes}
    for left, right in combinations(components, 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
