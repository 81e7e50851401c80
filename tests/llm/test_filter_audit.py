import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.llm import queries
from halfstar.llm.filter_audit import (
    DuplicateFilter,
    LossCategories,
    audit_filters,
    compute_removal_steps,
)
from halfstar.session import create_small_dataframe
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
    write_corpus,
)


def brute_force_audit(docs, filter_names):
    """Audit ``(group, failed_filters, *category_flags)`` rows by applying every filter order."""
    for group in {doc[0] for doc in docs}:
        group_docs, rows, shapley = (
            [doc[1:] for doc in docs if doc[0] == group],
            [],
            Counter(),
        )
        for order in map("".join, permutations(filter_names)):
            remaining = group_docs
            for step, name in enumerate(order, start=1):
                removed = [doc for doc in remaining if name in doc[0]]
                remaining = [doc for doc in remaining if name not in doc[0]]
                n_redundant = sum(name in doc[0] for doc in group_docs) - len(removed)
                n_unique = sum(doc[0] == name for doc in group_docs)
                category_losses = [
                    sum(doc[i] for doc in removed) for i in range(1, len(group_docs[0]))
                ]
                rows.append(
                    (
                        name,
                        order,
                        step,
                        len(remaining),
                        len(removed),
                        n_redundant,
                        n_unique,
                        *category_losses,
                    )
                )
                shapley[name] += len(removed)
        yield from ((group, *row, shapley[name], name) for name, *row in rows)


def test_compute_removal_steps_returns_first_failing_step():
    fails = np.arange(16)[:, None] >> np.arange(4) & 1 == 1
    orders = np.array(list(permutations(range(4))))
    expected = [
        [[*pattern[order], True].index(True) for order in orders] for pattern in fails
    ]
    assert compute_removal_steps(fails, np.argsort(orders).T).tolist() == expected


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_filter_interactions_matches_brute_force(request, tmp_path, session):
    rng = random.Random(0)
    boundary_cases = [
        generate_words(1, 199),
        generate_words(1, 200),
        generate_words(2, 100) * 2,
        generate_words(2, 100) * 2 + generate_words(2, 1),
    ]
    texts = [
        *map(" ".join, boundary_cases),
        "ABC" + "é" * 97,
        "ABC" + "🎬" * 96,
        "a A a",
    ]
    for seed in range(80):
        words = generate_words(seed, rng.choice([30, 150, 260])) * rng.choice([1, 1, 3])
        text = " ".join(words) + rng.choice(["", "", " #", "|", " &"])
        texts.append(text.upper() if rng.random() < 0.3 else text)
    texts += [*EDGE_CASE_TEXTS, *rng.choices(texts, k=30), *[texts[1]] * 60]
    rng.shuffle(texts)
    docs = [
        (i - 9, text, rng.choice(["en", "de", "", None]))
        for i, text in enumerate(texts)
    ]
    labels = {
        i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(-9, 300, 2)
    }

    filter_results, seen = [], set()
    for doc_id, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": not set(text).isdisjoint("#$%&*|"),
            "E": text in seen,
        }
        seen.add(text)
        category_flags = [label == 1 for label in labels.get(doc_id, (0, 0))]
        filter_results.append(
            (lang or "", "".join(filter(fails.get, fails)), *category_flags)
        )
    assert len({failed for _, failed, *_ in filter_results}) > 20

    folder = write_corpus(
        tmp_path, documents=docs, labels=[(i, *values) for i, values in labels.items()]
    )
    actual = queries.filter_interactions(request.getfixturevalue(session), folder)
    assert_rows_equal(actual, brute_force_audit(filter_results, "ABCDE"))


def test_audit_handles_null_ids_duplicate_rows_and_labels_and_conflicting_columns(
    spark,
):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (None, "a"),
        (None, "bb"),
        (None, "bb"),
        (3, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (4, None)]), "part", "mask", "fails0"
    )
    filters = {
        "c": DuplicateFilter(F.col("text")),
        "l": F.length("text") > 1,
        "s": DuplicateFilter(docs.mask),
    }
    labels = create_small_dataframe(
        spark, [(2, 0), (2, 1), (2, 1), (None, 1)], "doc_id BIGINT, mask INT"
    )
    actual = audit_filters(
        docs,
        filters,
        F.col("part"),
        LossCategories(labels, {"x": labels.mask == 1}),
        "",
    )
    failed_filters = ["", "", "cs", "cs", "ls", "ls", "s", "cs"]
    filter_results = [
        ("mine", failed, i == 2) for i, failed in enumerate(failed_filters)
    ]
    assert_rows_equal(actual, brute_force_audit(filter_results, "cls"))


def test_audit_handles_single_filter_and_empty_input_and_rejects_too_many_filters(
    spark,
):
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS))
    filters = {"short": F.length("text") < 5}
    assert_rows_equal(
        audit_filters(docs, filters), [("", "short", 1, 7, 3, 0, 3, 3, "short")]
    )
    assert_rows_equal(audit_filters(docs.limit(0), filters), [])
    with pytest.raises(ValueError, match="1 to 8 filters"):
        audit_filters(docs, dict.fromkeys("123456789", F.lit(True)))
