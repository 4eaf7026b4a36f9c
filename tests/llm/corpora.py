"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql.functions import lit
from pyspark.sql.types import DataType, StructType

from tillhouse.schemas import ID, TEXT, schema
from tillhouse.sources.literals import create_literal_df

DOCUMENTS_SCHEMA = schema(doc_id=ID, text=TEXT)
SYLLABLES = {
    "aa": "ka lo mi ta ne su ra vi".split(),
    "bb": "sch ün ber keit ach zw eil ung".split(),
    "cc": "при вет мир до ста ко ло ни".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row score kept id words window key_id listed_id lot copies claim n_tokens features node spans".split()


def generate_text(seed, num_words: int, language: str = "aa") -> str:
    rng = random.Random(f"{seed} {language}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def mutate_text(text: str, seed, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"x{rng.getrandbits(30):x}"
    return " ".join(words)


def documents(spark, rows, **extra_columns: DataType):
    """Build a multi-partition DataFrame of id, text and `extra_columns`, plus columns that test name collisions."""
    df = create_literal_df(
        spark, rows, StructType([*DOCUMENTS_SCHEMA, *schema(**extra_columns)])
    )
    return df.repartition(3).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra"))
    )


def sort_rows(rows) -> list:
    """Return rows as sorted tuples for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)
