"""Helpers for building small test corpora. All texts are synthetic."""

import random

DOCS_SCHEMA = "doc_id long, text string"
SYLLABLES = "ka lo mi ra ten sho vu né dor pli es an".split()


def prose(chance: random.Random, words: int, syllables=SYLLABLES) -> str:
    """Generate sentences of random synthetic words, with a few sentences per line."""

    def generate_word(position: int) -> str:
        separator = ".\n" if position % 36 == 35 else ". " if position % 9 == 8 else " "
        return "".join(chance.choices(syllables, k=chance.randint(1, 3))) + separator

    return "".join(map(generate_word, range(words))).rstrip(". \n") + "."


def make_docs_df(spark, rows):
    """Create a DataFrame from (doc_id, text) pairs, with at most three partitions."""
    return spark.createDataFrame(list(rows), DOCS_SCHEMA).coalesce(3)


def with_conflicting_columns(docs, *names: str):
    """Add columns whose names collide with an operator's internal or output columns."""
    return docs.selectExpr(
        "*",
        *[
            f"'mine' as `{name}`"
            for name in ("row", "row_key", "key", "odd.name", *names)
        ],
    )


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
