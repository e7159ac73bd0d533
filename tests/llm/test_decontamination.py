"""Tests for detecting verbatim and reparameterised benchmark items and keeping clean documents."""

import re

import pytest

from courtledger.llm import queries
from courtledger.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from courtledger.operators.joins import BROADCAST_BYTES_KEY
from tests.compare import to_multiset, rows
from tests.feed import create_df
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    assert_multisets_equal,
    assert_conflicting_columns_preserved,
    make_document,
    create_documents_df,
    make_numbered_documents,
    generate_text,
    with_conflicting_columns,
)

# This question and the other benchmark items are synthetic.
QUESTION_TEMPLATE = (
    "{0} has {3} {5} of rope and gives {4} {5} to {1}. Later {2} finds some more rope in the shed,"
    " so how much rope must {6} now buy?"
)
ITEM = QUESTION_TEMPLATE.format("Mara", "Tobin", "Mara", 12, 5, "meters", "Mara")
SHORT_ITEM = "Which moon hides the seventh gate?"
ITEMS = [
    (7, ITEM),
    (8, SHORT_ITEM),
    (9, "Say hello."),
    (10, None),
    (11, ""),
    (12, ITEM),
    (7, ITEM),
]


def _create_benchmark_df(spark, items=ITEMS):
    return with_conflicting_columns(
        create_df(spark, "item_id bigint, text string", items)
    )


def _inside(passage: str) -> str:
    return f"{generate_text(1, 30)} {passage} {generate_text(2, 30).lower()}"


# (passage, id of the benchmark item it matches, whether the match is reparameterised)
CASES = [
    (ITEM, 7, False),
    (ITEM.upper(), 7, False),
    (ITEM.lower().replace(" ", " \n ").replace(".", "!!"), 7, False),
    (
        QUESTION_TEMPLATE.format(
            "Li Na", "Osk", "Li Na", "1,500", "twenty six", "feet", "Li Na"
        ),
        7,
        True,
    ),
    (
        QUESTION_TEMPLATE.format("Mara", "Tobin", "Mara", 3.5, 2, "meters", "Mara"),
        7,
        True,
    ),
    (QUESTION_TEMPLATE.format("Ann", "Bo", "Cem", 9, 4, "feet", "Dov"), None, False),
    (QUESTION_TEMPLATE.format("Ann", "Bo", "Ann", 9, 4, "feet", "Dov"), None, False),
    (QUESTION_TEMPLATE.format("Ann", "Ann", "Ann", 9, 4, "feet", "Ann"), None, False),
    (
        QUESTION_TEMPLATE.format("Easy Sums\nAnn", "Bo", "Ann", 4, 4, "yards", "Ann"),
        7,
        True,
    ),
    (
        QUESTION_TEMPLATE.format("Ann", "Bo", "Ann", 4, 1, "miles", "Ann").replace(
            "es to", "e to"
        ),
        7,
        True,
    ),
    (" ".join(ITEM.split()[4:17]), 7, False),
    (" ".join(ITEM.split()[4:16]), None, False),
    (ITEM.replace("some", "even"), 7, False),
    (" ".join(reversed(ITEM.split())), None, False),
    (SHORT_ITEM, 8, False),
    ("Say hello.", None, False),
]


@pytest.mark.parametrize("broadcast_bytes", ["1000000", "0"])
def test_flags_only_contaminated_documents(spark, settings, broadcast_bytes):
    documents_df = create_documents_df(
        spark, make_numbered_documents(_inside(passage) for passage, *_ in CASES)
    )
    with settings({BROADCAST_BYTES_KEY: broadcast_bytes}):
        flagged_df = flag_contaminated(documents_df, _create_benchmark_df(spark))
        actual = rows(
            flagged_df, "doc_id", "contaminated", "item_id", "reparameterised"
        )
    assert_multisets_equal(
        actual,
        to_multiset(
            *(
                (doc_id, bool(item_id), item_id, reparameterised)
                for doc_id, (_, item_id, reparameterised) in enumerate(CASES)
            )
        ),
    )


def test_detects_reparameterised_questions_with_many_slots(spark):
    # These benchmark items and passages are synthetic.
    items = [
        (
            1,
            "Tom ran 5 km in 20 minutes and Ann ran 3 km in 15 minutes. Who is faster?",
        ),
        (2, "Add 3 kg, 4 g, 5 mg, 6 oz."),
        (3, "Mary Ann owes Li Na twenty five dollars."),
        (4, "Find the median of 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14."),
    ]
    numbers = ", ".join(map(str, range(31, 45)))
    cases = [
        (
            "Joe ran 8 miles in 50 minutes and Eva ran 6 miles in 45 minutes. Who is faster?",
            1,
            1,
        ),
        (
            "Joe ran 8 miles in 50 minutes and Eva ran 6 miles in 45 minutes.",
            1,
            15 / 18,
        ),
        (
            "Joe ran 8 miles in 50 minutes and Eva ran 6 feet in 45 minutes. Who is faster?",
            None,
            0,
        ),
        ("Add 9 feet, 8 cm, 7 mm, 2 yards.", 2, 1),
        ("Add 9 feet, 8 cm, 7 mm, 2 more.", None, 0),
        ("so Joe owes Eva 7 euros.", 3, 1),
        (f"Find the median of {numbers}.", 4, 1),
        (f"on the pages of {numbers}.", None, 0),
    ]
    documents_df = create_documents_df(
        spark, make_numbered_documents(_inside(passage) for passage, *_ in cases)
    )
    benchmark_df = _create_benchmark_df(spark, items)
    actual = rows(
        flag_contaminated(documents_df, benchmark_df),
        "doc_id",
        "item_id",
        "covered",
        "reparameterised",
    )
    expected = [
        (doc_id, item_id, round(coverage, 11), bool(item_id))
        for doc_id, (_, item_id, coverage) in enumerate(cases)
    ]
    assert_multisets_equal(actual, to_multiset(*expected))
    clean_ids = to_multiset(
        *((doc_id,) for doc_id, item_id, *_ in expected if not item_id)
    )
    assert_multisets_equal(
        rows(drop_contaminated(documents_df, benchmark_df), "doc_id"), clean_ids
    )


def test_variants_of_one_template_are_matched_once(spark):
    texts = [
        QUESTION_TEMPLATE.format("Ida", "Jo", "Ida", 100 + i, i, "km", "Ida")
        for i in range(50)
    ]
    variants = list(enumerate(texts))
    matches_df = find_contamination(
        create_documents_df(spark, make_numbered_documents([ITEM])),
        _create_benchmark_df(spark, variants),
    )
    assert rows(
        matches_df, "item_id", "verbatim", "covered", "consistency"
    ) == to_multiset((0, False, 1, 1))


def test_widely_shared_passage_does_not_cause_join_explosion(spark):
    # Joining every document to every item would produce over half a billion rows.
    preamble = generate_text(3, 30).lower()
    items = [
        (item_id, f"{preamble} {generate_text(10_000 + item_id, 20)}")
        for item_id in range(2000)
    ]
    documents = make_numbered_documents(
        f"{'pad ' * (i % 50)}{preamble}" for i in range(6000)
    )
    matches_df = find_contamination(
        create_documents_df(spark, documents), _create_benchmark_df(spark, items)
    )
    assert rows(matches_df, "n_items", "item_id", "covered") == {(2000, 0, 0.6): 6000}


def test_keeps_edge_case_rows_unless_contaminated(spark):
    trailing_match_doc = make_document(5, f"{generate_text(5, 50_000)} {ITEM}")
    contaminated_docs = [
        make_document(None, ITEM),
        make_document(1010, ITEM),
        trailing_match_doc,
    ]
    documents_df = create_documents_df(
        spark, EDGE_CASE_DOCUMENTS + 2 * contaminated_docs
    )
    benchmark_df = _create_benchmark_df(spark, [(None, ITEM), (None, None)])
    clean_table = drop_contaminated(documents_df, benchmark_df).toArrow()
    assert_multisets_equal(
        rows(clean_table, *documents_df.columns[:5]), to_multiset(*EDGE_CASE_DOCUMENTS)
    )
    assert_conflicting_columns_preserved(clean_table)
    flag_counts = rows(flag_contaminated(documents_df, benchmark_df), "contaminated")
    assert flag_counts == {(False,): len(EDGE_CASE_DOCUMENTS), (True,): 6}


def test_empty_tables(spark):
    assert not rows(
        flag_contaminated(create_documents_df(spark, []), _create_benchmark_df(spark))
    )
    flagged_df = flag_contaminated(
        create_documents_df(spark, make_numbered_documents([ITEM])),
        _create_benchmark_df(spark, []),
    )
    assert rows(flagged_df, "contaminated") == to_multiset((False,))


def test_job_flags_documents_with_13_gram_overlap(spark, sample_archive):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", text.casefold())
        return set(zip(*(words[offset:] for offset in range(13))))

    def read_rows(table_name, *columns):
        return rows(
            spark.read.parquet(f"{sample_archive}/{table_name}.parquet"), *columns
        )

    benchmark_ngrams = set().union(
        *(extract_ngrams(text) for (text,) in read_rows("benchmark", "text"))
    )
    documents = read_rows("documents", "doc_id", "text")
    expected = to_multiset(
        *(
            (doc_id, not benchmark_ngrams.isdisjoint(extract_ngrams(text)))
            for doc_id, text in documents
        )
    )
    flagged_df = queries.benchmark_decontamination(spark, sample_archive)
    assert any(contaminated for _, contaminated in expected)
    assert_multisets_equal(rows(flagged_df, "doc_id", "contaminated"), expected)
