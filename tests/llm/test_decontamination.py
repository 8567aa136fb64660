"""Tests for benchmark decontamination against a brute-force comparison of all n-gram pairs."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from starcube.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_contamination,
    find_short_items,
)
from starcube.session import settings
from tests.llm.support import (
    COLLIDING_COLUMN_NAMES,
    make_documents_df,
    edge_case_rows,
    random_text,
    replace_words,
    with_colliding_columns,
)
from tests.support import NO_BROADCASTS, row_multiset


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


def min_substitutions(text, item_text):
    doc_tokens, item_tokens = (
        re.findall(r"[^\W_]+", (s or "").lower()) for s in (text, item_text)
    )
    size = min(len(item_tokens), 13)
    windows = [
        [t[i : i + size] for i in range(len(t) - size + 1)]
        for t in (doc_tokens, item_tokens)
    ]
    distances = (
        sum(x != y for x, y in zip(a, b, strict=True))
        for a in windows[0]
        for b in windows[1]
        if size >= 8 and a[0] == b[0] and a[-1] == b[-1]
    )
    return min((n for n in distances if n <= (2 if size == 13 else 0)), default=None)


def brute_force(rows, items):
    result = Counter()
    for doc_id, text in rows:
        distances = {item_id: min_substitutions(text, item) for item_id, item in items}
        distances = {item_id: n for item_id, n in distances.items() if n is not None}
        item_ids = tuple(
            sorted(item_id for item_id in distances if item_id is not None)
        )
        result[
            doc_id, bool(distances), item_ids, min(distances.values(), default=None)
        ] += 1
    return result


def run_decontamination(*args):
    rows = find_contamination(*args).collect()
    return Counter(
        (r.doc_id, r.contaminated, tuple(r.item_ids), r.substitutions) for r in rows
    )


def test_matches_any_two_interior_substitutions_but_not_three(spark):
    item = random_text(1, 13)
    position_sets = [*combinations(range(1, 12), 2), *combinations(range(1, 12), 3)]
    rows = [
        (len(positions), replace_words(item, *positions)) for positions in position_sets
    ]
    actual = run_decontamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, [(7, item)])
    )
    assert actual == {(2, True, (7,), 2): 55, (3, False, (), None): 165}


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 50_000])
def test_overlaps_match_brute_force_for_any_broadcast_size(spark, broadcast_bytes):
    items = [(size, random_text(size, size)) for size in (5, 7, 8, 12, 13, 14, 40)]
    items += [
        (None, random_text(99, 20)),
        (50, None),
        (51, ""),
        (40, random_text(40, 40)),
    ]
    rng = random.Random(0)
    rows = edge_case_rows(random_text(40, 40))
    for doc_id in range(200):
        _, item = rng.choice(items[:8])
        mutated_words = replace_words(
            item, *rng.sample(range(40), rng.randrange(14))
        ).split()
        passage = ",\n".join(mutated_words[rng.randrange(3) :]).upper()
        prefix = random_text(doc_id + 200, doc_id % 9)
        suffix = random_text(0, doc_id % 4)
        rows.append((doc_id, f"{prefix} {passage} {suffix}"))
    docs = with_colliding_columns(make_documents_df(spark, rows))
    with settings(spark, NO_BROADCASTS):
        actual = run_decontamination(
            docs,
            make_benchmark_df(spark, items),
            SpacedSeeds(broadcast_bytes=broadcast_bytes),
        )
    assert actual == brute_force(rows, items)


def test_lists_all_items_that_share_a_passage(spark):
    passage = random_text(1, 40)
    items = [(i, f"{passage} {random_text(100 + i, 15)}") for i in range(4)] + [
        (None, passage)
    ]
    items += [(8, random_text(2, 10)), (9, random_text(2, 10))]
    excerpt = " ".join(passage.split()[10:25])
    rows = [
        (1, excerpt),
        (2, replace_words(excerpt, 7)),
        (3, random_text(2, 10)),
        (4, random_text(102, 15)),
    ]
    rows += [(5, f"{items[3][1]} {random_text(2, 10)}")]
    with settings(spark, NO_BROADCASTS):
        actual = run_decontamination(
            make_documents_df(spark, rows), make_benchmark_df(spark, items)
        )
    assert (1, True, (0, 1, 2, 3), 0) in actual and actual == brute_force(rows, items)


def test_detects_embedded_items_in_scripts_without_spaces(spark):
    # These questions are synthetic test data.
    chinese = "小明每天早上骑自行车去学校，他一周一共骑了多少公里？"
    japanese = "つぎのうちコーヒーをいちばん多く作っている国はどれですか"
    thai = "แม่น้ำสายใดยาวที่สุดในประเทศ"
    items = make_benchmark_df(spark, [(1, chinese), (2, japanese), (3, thai)])
    rows = [
        (1, f"question请问{chinese}答案"),
        (2, f"では{japanese}ね"),
        (3, f"ถาม{thai}ตอบ"),
    ]
    rows += [(4, "小红每天晚上骑自行车去学校"), (5, "小明每天晚上都在家里认真地写作业")]
    expected = [(i, True, (i,), 0) for i in (1, 2, 3)] + [
        (4, True, (1,), 2),
        (5, False, (), None),
    ]
    assert run_decontamination(make_documents_df(spark, rows), items) == Counter(
        expected
    )
    assert row_multiset(drop_contaminated(make_documents_df(spark, rows), items)) == {
        rows[-1]: 1
    }


def test_reports_short_items(spark):
    texts = [
        None,
        "?!",
        "abc汉字12 Việt слово 한국어",
        random_text(3, 8),
        random_text(4, 12),
        random_text(5, 13),
    ]
    items = make_benchmark_df(spark, list(enumerate(texts)))
    expected = [
        (0, 0, False),
        (1, 0, False),
        (2, 7, False),
        (3, 8, True),
        (4, 12, True),
    ]
    assert row_multiset(find_short_items(items)) == Counter(expected)
    for operator in (find_contamination, drop_contaminated):
        with pytest.warns(UserWarning, match="3 benchmark item.* fewer than 8 tokens"):
            operator(make_documents_df(spark, []), items)


def test_keeps_clean_rows_and_detects_overlap_at_end_of_long_text(spark):
    clean_rows = [
        (1, random_text(2, 50)),
        (2, None),
        (None, random_text(3, 50)),
        (4, ""),
    ]
    contaminated_rows = [
        (1, random_text(1, 20)),
        (None, random_text(1, 20)),
        (5, f"{random_text(5, 200_000)} {random_text(1, 20)}"),
    ]
    docs = with_colliding_columns(
        make_documents_df(spark, clean_rows + contaminated_rows)
    )
    result = drop_contaminated(
        docs, make_benchmark_df(spark, [(0, random_text(1, 20))])
    )
    assert result.columns == docs.columns
    assert row_multiset(result) == Counter(
        (*row, *COLLIDING_COLUMN_NAMES) for row in clean_rows
    )


def test_periodic_text_with_many_matches_reports_one_overlap(spark):
    actual = run_decontamination(
        make_documents_df(spark, [(1, "0 " * 40_000)]),
        make_benchmark_df(spark, [(7, "0 " * 30)]),
    )
    assert actual == {(1, True, (7,), 0): 1}


def test_handles_empty_tables(spark):
    rows = [(1, random_text(1, 20))]
    assert (
        run_decontamination(
            make_documents_df(spark, []), make_benchmark_df(spark, rows)
        )
        == {}
    )
    assert run_decontamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, [])
    ) == {(1, False, (), None): 1}


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        SpacedSeeds(masks=("1111111",))
