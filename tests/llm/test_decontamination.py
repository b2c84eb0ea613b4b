"""Tests for benchmark decontamination. All benchmark items and documents are synthetic."""

import pytest

from tests.llm.support import documents, random_text
from tests.support import collect_dicts, collect_sorted_tuples
from wakeline.llm.decontamination import drop_contaminated, flag_contaminated

QUESTION_TEMPLATE = "{} walks {} {} to the market and {} rides {} {} further. How far from home is {} when {} gets there?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ann", 3, "km", "Bob", 12, "km", "Ann", "Bob"
)
SHORT_ITEM = "which river runs through the oldest capital of the north"
NUMERIC_ITEM = "4 8 15 16 23 42 108 216 432 864"

# Case name -> (text, expected ``reparameterised`` flag). The flag is None if the text is not contaminated.
CONTAMINATION_CASES = {
    "verbatim": (ORIGINAL_QUESTION, False),
    "shouted": (ORIGINAL_QUESTION.upper(), False),
    "reflowed": (ORIGINAL_QUESTION.lower().replace(" ", ",\n"), False),
    "other values": (
        QUESTION_TEMPLATE.format(
            "Zoé", "1,250.5", "miles", "Ravi", "seven", "miles", "Zoé", "Ravi"
        ),
        True,
    ),
    "interrupted": (
        ORIGINAL_QUESTION.replace("further.", "further, as they do on most days."),
        False,
    ),
    "one name altered once": (
        QUESTION_TEMPLATE.format("Ann", 3, "km", "Bob", 12, "km", "Ann", "Kim"),
        False,
    ),
    "short item": (SHORT_ITEM, False),
    "figures": (NUMERIC_ITEM, False),
    "one name becomes two": (
        QUESTION_TEMPLATE.format("Eve", 3, "km", "Ravi", 12, "km", "Kim", "Ravi"),
        None,
    ),
    "two names become one": (
        QUESTION_TEMPLATE.format("Eve", 3, "km", "Eve", 12, "km", "Eve", "Eve"),
        None,
    ),
    "one unit becomes two": (
        QUESTION_TEMPLATE.format("Eve", 3, "miles", "Ravi", 12, "hours", "Eve", "Ravi"),
        None,
    ),
    "common phrase": ("how far from home is ann when bob", None),
    "part of a short item": (SHORT_ITEM.rpartition(" ")[0], None),
    "other figures": (" ".join(map(str, range(40))), None),
}


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, SHORT_ITEM),
        (None, NUMERIC_ITEM),
        (4, None),
        (5, "the market"),
    ]
    return spark.createDataFrame(items, "item_id long, text string")


def test_flags_only_copies_and_consistent_reparameterisations(spark, benchmark):
    rows = [
        (n, f"{random_text(n, 30)} {text} {random_text(-n, 30)}")
        for n, (text, _) in enumerate(CONTAMINATION_CASES.values())
    ]
    results = collect_dicts(
        flag_contaminated(documents(spark, rows), benchmark).orderBy("doc_id")
    )
    actual = {
        name: row["reparameterised"] if row["contaminated"] else None
        for name, row in zip(CONTAMINATION_CASES, results)
    }
    assert actual == {
        name: expected for name, (_, expected) in CONTAMINATION_CASES.items()
    }
    assert rows[0][1][
        results[0]["start"] : results[0]["end"]
    ] == ORIGINAL_QUESTION.rstrip("?")
    assert (results[3]["item_id"], results[3]["coverage"], results[3]["n_items"]) == (
        1,
        1.0,
        1,
    )


def test_handles_null_empty_duplicate_and_long_documents(spark, benchmark):
    text_with_two_items = (
        f"{random_text('long', 200_000)} {ORIGINAL_QUESTION} {SHORT_ITEM}"
    )
    rows = [
        (1, None),
        (2, ""),
        (None, ORIGINAL_QUESTION),
        (3, ORIGINAL_QUESTION),
        (3, ORIGINAL_QUESTION),
        (3, "clean"),
        (4, text_with_two_items),
    ]
    docs = documents(spark, rows)
    assert collect_sorted_tuples(
        flag_contaminated(docs, benchmark),
        "doc_id",
        "contaminated",
        "n_items",
        "item_id",
    ) == [
        (None, True, 1, 1),
        (1, False, 0, None),
        (2, False, 0, None),
        (3, False, 0, None),
        (3, True, 1, 1),
        (3, True, 1, 1),
        (4, True, 2, 2),
    ]
    clean_docs = drop_contaminated(docs, benchmark)
    assert (
        clean_docs.columns,
        collect_sorted_tuples(clean_docs, "doc_id", "text"),
    ) == (docs.columns, [(1, None), (2, ""), (3, "clean")])


def test_empty_tables(spark, benchmark):
    assert flag_contaminated(documents(spark, []), benchmark).isEmpty()
    docs = documents(spark, [(1, ORIGINAL_QUESTION)])
    assert collect_sorted_tuples(
        flag_contaminated(docs, benchmark.limit(0)), "contaminated"
    ) == [(False,)]
