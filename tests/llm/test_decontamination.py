import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickledger.llm.decontamination import (
    ContainmentIndex,
    drop_contaminated,
    find_contamination,
)
from clickledger.llm.queries import contaminated_documents
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_matches_named_sql,
    documents,
    get_physical_plan,
    generate_text,
    collect_tuples,
)
from tests.support import assert_same_rows

# Synthetic benchmark items. SHORT has ten shingles.
SHORT = generate_text(1, 14)
LONG = generate_text(2, 200)
NAMELESS = generate_text(3, 5)
BENCHMARK_ITEMS = [
    (1, SHORT),
    (1, SHORT),
    (2, LONG),
    (None, NAMELESS),
    (4, None),
    (5, ""),
    (6, "one"),
]


def shingles(text):
    words = text.split()
    return set(zip(*(words[i:] for i in range(5))))


def slice_words(text, start, end):
    return " ".join(text.split()[start:end])


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_search_matches_brute_force_for_all_item_sizes(threshold):
    rng = random.Random(0)
    items = [
        generate_text(n, rng.choice([5, 6, 12, 13, 21, 40, 150, 700]))
        for n in range(60)
    ]

    def generate_contaminated_text(seed):
        item = rng.choice(items)
        excerpt = slice_words(item, 0, round(len(item.split()) * rng.uniform(0.5, 1.2)))
        return f"{generate_text(seed, rng.randrange(900))} {excerpt} {generate_text(seed + 5000, seed % 3)}"

    texts = [generate_contaminated_text(seed) for seed in range(1000, 1300)]
    indexed_item_shingles = list(enumerate(map(shingles, items)))
    containment_scores = [
        (
            text_index,
            item_index,
            len(item_shingles & text_shingles) / len(item_shingles),
        )
        for text_index, text_shingles in enumerate(map(shingles, texts))
        for item_index, item_shingles in indexed_item_shingles
    ]
    matches = ContainmentIndex(pa.array(items), 5, threshold).search(pa.array(texts))
    assert (
        list(matches)
        == [match for match in containment_scores if match[2] >= threshold]
        != []
    )


def test_shared_preamble_is_not_flagged_as_contamination():
    preamble = generate_text(0, 10)
    items = [f"{preamble} {generate_text(n, 12)}" for n in range(1, 3000)]
    texts = [
        f"{generate_text(-n, 3)} {preamble} {generate_text(n + 5000, 200)}"
        for n in range(20)
    ] + [items[7]]
    assert list(ContainmentIndex(pa.array(items), 5, 0.8).search(pa.array(texts))) == [
        (20, 7, 1)
    ]


@pytest.mark.parametrize("index_bytes", [2**22, 500])
def test_detects_contamination_at_any_position_and_keeps_clean_rows(spark, index_bytes):
    filler = generate_text(9, 60_000)
    contaminated_rows = [
        (1, f'{filler} "{SHORT.upper()}."', 1.0, [1]),
        (2, slice_words(SHORT, 0, 12), 0.8, [1]),
        (
            3,
            f"{slice_words(LONG, 0, 100)} {filler} {slice_words(LONG, 96, 200)}",
            1.0,
            [2],
        ),
        (None, f"{LONG}\n{SHORT}", 1.0, [1, 2]),
        (906, NAMELESS, 1.0, []),
        (906, NAMELESS, 1.0, []),
    ]
    other_rows = [*EDGE_CASE_ROWS, (7, f"{slice_words(SHORT, 0, 11)} " * 5)]
    # Item 6 is a single word that also appears in some of these texts.
    rows = [
        (
            (doc_id, text, 1.0, [*item_ids, 6])
            if "one" in (text or "").split()
            else (doc_id, text, score, item_ids)
        )
        for doc_id, text, score, item_ids in contaminated_rows
        + [(*row, 0.0, []) for row in other_rows]
    ]
    clean_rows = [(doc_id, text) for doc_id, text, score, _ in rows if not score]
    docs = documents(spark, [row[:2] for row in rows])
    benchmark = documents(spark, BENCHMARK_ITEMS, "item_id")
    expected = [
        (doc_id, score > 0, score, item_ids) for doc_id, _, score, item_ids in rows
    ]
    result_df = find_contamination(docs, benchmark, index_bytes=index_bytes)
    assert_same_rows(result_df.collect(), expected)
    clean_df = drop_contaminated(docs, benchmark, index_bytes=index_bytes)
    assert clean_df.columns == docs.columns
    assert_same_rows(collect_tuples(clean_df, "doc_id", "text"), clean_rows)


def test_items_shorter_than_a_shingle_require_a_full_match(spark, tmp_path):
    # Synthetic benchmark items and documents.
    items = [
        "zyx",
        "quv rst",
        "Quv, rst!",
        "tu vw xy",
        "qq rr ss tt",
        "?!",
        None,
        SHORT,
    ]
    item_ids_by_text = {
        f"{generate_text(4, 300)} ZYX. {SHORT} zyx": [0, 7],
        "quv\nrst": [1, 2],
        f"tu vw xy {generate_text(5, 50)} qq rr ss tt": [3, 4],
        "zyxw rst quv tu vw ab xy qq rr ss": [],
        "tt ?!": [],
        None: [],
    }
    for name, id_col, texts in [
        ("benchmark", "item_id", items),
        ("documents", "doc_id", list(item_ids_by_text)),
    ]:
        table = pa.table({id_col: range(len(texts)), "text": texts})
        pq.write_table(table, tmp_path / f"{name}.parquet")
    result_df = contaminated_documents(spark, str(tmp_path))
    expected = [
        (doc_id, bool(ids), float(bool(ids)), ids)
        for doc_id, ids in enumerate(item_ids_by_text.values())
    ]
    assert_same_rows(result_df.collect(), expected)
    assert_matches_named_sql(result_df, "contaminated_documents", str(tmp_path))


@pytest.mark.parametrize("operator", [find_contamination, drop_contaminated])
def test_single_index_scans_once_without_shuffle(
    spark, tmp_path, no_broadcast, operator
):
    documents(spark, [(1, SHORT), (2, LONG)]).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    benchmark = documents(spark, BENCHMARK_ITEMS, "item_id")
    plan = get_physical_plan(operator(docs, benchmark))
    assert [
        plan.count(node) for node in ("FileScan", "ArrowEvalPython", "Exchange")
    ] == [1, 1, 0]


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(
            documents(spark, []), documents(spark, BENCHMARK_ITEMS, "item_id")
        ).count()
        == 0
    )
    empty_benchmark = documents(spark, [], "item_id")
    assert (
        drop_contaminated(documents(spark, [(1, SHORT)]), empty_benchmark).count() == 1
    )
