import re
from contextlib import nullcontext

import pytest

from quayside.llm import line_dedup
from quayside.llm.corpus import in_columns
from quayside.llm.line_dedup import dedup_lines, drop_repeated_lines
from quayside.llm.union_find import find_roots
from quayside.sources.storage import Storage
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    assert_colliding_columns_preserved,
    add_colliding_columns,
    documents,
)
from tests.support import Crash, assert_same_rows, get_final_plan, make_dataframe


def expected_lines(docs: list[tuple]) -> list[tuple]:
    shingle_sets = {
        (doc_id, line_number): brute_force.get_shingles(line, 10)
        for doc_id, text in docs
        for line_number, line in enumerate((text or "").split("\n"))
        if doc_id is not None and brute_force.split_words(line)
    }
    roots = brute_force.find_connected_components(
        shingle_sets, brute_force.find_similar_pairs(shingle_sets)
    )
    results = []
    for doc_id, text in docs:
        removed = [
            key[1] for key in shingle_sets if key[0] == doc_id and roots[key] != key
        ]
        lines = [
            line
            for index, line in enumerate((text or "").split("\n"))
            if index not in removed
        ]
        results.append((doc_id, text and "\n".join(lines), removed))
    return results


def test_edge_cases_match_brute_force(spark, like_a_cluster, monkeypatch):
    monkeypatch.setattr(line_dedup, "_BLOCK_LINES", 8)
    generator = TextGenerator(1)
    boilerplate = generator.prose(30)
    chain = [generator.prose(40)]
    for _ in range(25):
        chain.append(generator.edited(chain[-1], 1))
    variants = [
        generator.edited(boilerplate, generator.random.randrange(4)) for _ in range(80)
    ]
    lines = chain + variants + [line + "!" for line in variants[:30]]
    lines += ["Menu", "Menu.", "", " "] * 5
    generator.random.shuffle(lines)
    texts = ["\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)]
    long_line = generator.prose(20_000)
    rows = [
        *enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                long_line,
                generator.edited(long_line, 9),
            ],
            -3,
        )
    ]
    rows += [rows[0], rows[9], (None, boilerplate), (None, None)]

    actual = dedup_lines(add_colliding_columns(documents(spark, rows))).collect()

    assert_same_rows(
        [(r.doc_id, r.text, r.removed_lines) for r in actual], expected_lines(rows)
    )
    assert_colliding_columns_preserved(actual)


def test_drops_emptied_documents_and_deduplicates_lines_across_duplicate_ids(spark):
    rows = [
        (1, "first\nshared"),
        (2, "shared\n\nfirst"),
        (3, " "),
        (4, "tied\na"),
        (4, "tied\nb"),
    ]
    actual = drop_repeated_lines(documents(spark, rows)).collect()
    assert sorted(row.doc_id for row in actual) == [1, 3, 4, 4]
    lines = " ".join(row.text for row in actual).split()
    assert sorted(lines) == ["a", "b", "first", "shared", "tied"]


def test_retained_lines_are_not_broadcast(spark):
    plan = get_final_plan(
        dedup_lines(documents(spark, [(1, "first\nshared"), (2, "shared\nlast")]))
    )
    assert "ShuffledHashJoin" in plan and "Broadcast" not in plan


def test_lines_are_deduplicated_and_sketched_in_one_shuffle(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "settle", lambda df: df)
    docs = documents(
        spark, [(2, "shared\nlast"), (1, "first\nshared")]
    ).localCheckpoint()
    lines_df = line_dedup._distinct_lines(docs, line_dedup.LineSimilarityConfig())
    assert get_final_plan(lines_df).count("Exchange") == 1
    assert_same_rows(
        lines_df.select("place.doc_id", "place.number"), [(1, 0), (1, 1), (2, 1)]
    )


def test_pair_verification_is_exact_for_all_lengths_and_uses_codegen(spark):
    text = "\U0001f600" + TextGenerator(4).prose(40)
    lines = [text[:length] for length in range(1, 110)] + [
        "ab" * 6,
        "ab" * 40,
        "ba" * 21 + "c",
    ]
    lines_df = make_dataframe(
        spark, enumerate(lines), {"node": "bigint", "line": "string"}
    )
    pairs_df = (
        lines_df.select("node")
        .crossJoin(lines_df.selectExpr("node AS other"))
        .filter("node < other")
    )
    shingle_sets = {
        node: brute_force.get_shingles(line, 10) for node, line in enumerate(lines)
    }

    verified_df = line_dedup._verify_candidate_pairs(
        pairs_df, lines_df, line_dedup.LineSimilarityConfig()
    )

    assert_same_rows(verified_df, brute_force.find_similar_pairs(shingle_sets))
    assert "lambdafunction" not in get_final_plan(verified_df)


def test_sketch_codegen_stays_below_jit_method_size_limit(spark, capsys):
    lines_df = line_dedup._distinct_lines(
        documents(spark, [(1, "a line")]), line_dedup.LineSimilarityConfig()
    )
    lines_df.collect()
    lines_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_row_hashes_are_not_copied_for_each_min_aggregate(spark, capsys):
    lines_df = line_dedup._distinct_lines(
        documents(spark, [(1, "a line")]), line_dedup.LineSimilarityConfig()
    )
    lines_df.collect()
    lines_df.explain("codegen")
    param_lists = re.findall(
        r"void \w*doAggregate_min_\d+\((.*?)\)", capsys.readouterr().out
    )
    assert param_lists and max(params.count(",") for params in param_lists) < 4


def test_only_documents_with_candidate_duplicate_lines_are_resplit(spark, monkeypatch):
    original_keep_lines = line_dedup._keep_lines
    intact_ids = []

    def spy_keep_lines(docs, retained_df):
        intact_ids.extend(
            row.doc_id for row in retained_df.filter("is_intact").collect()
        )
        return original_keep_lines(docs, retained_df)

    monkeypatch.setattr(line_dedup, "_keep_lines", spy_keep_lines)
    lines = [f"line {number}" for number in range(330)]
    texts = ["\n\n".join(lines[:64] + lines[127:193] + lines[256:]), "\n".join(lines)]
    rows = [
        *enumerate([*texts, "twice\ntwice", "own\n \nline 3", "line 64", "alone\n"])
    ]

    assert_same_rows(dedup_lines(documents(spark, rows)), expected_lines(rows))
    assert sorted(intact_ids) == [0, 5]


def test_only_empty_or_ascii_whitespace_lines_count_as_blank(spark):
    text = "\n".join(["", " \t\r", "\x0b\x0c", " indented", "\x01", "!", "\u00a0"])
    actual = dedup_lines(documents(spark, [(1, text), (2, text)]))
    assert_same_rows(actual, [(1, text, []), (2, "\n \t\r\n\x0b\x0c", [3, 4, 5, 6])])


@pytest.mark.parametrize("fails", [False, True])
def test_in_columns_cleans_up_temporary_files(spark, fails):
    with pytest.raises(Crash) if fails else nullcontext(), in_columns(
        spark.range(3)
    ) as df:
        files = df.inputFiles()
        assert_same_rows(df, [(0,), (1,), (2,)])
        if fails:
            raise Crash
    assert files and not any(map(Storage(spark).exists, files))


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []


def test_union_find_handles_chain_and_star_graphs(spark):
    nodes = TextGenerator(2).random.sample(range(-100, 100), 200)
    edges = [
        *zip(nodes[:120], nodes[1:121]),
        *((nodes[-1], node) for node in nodes[150:]),
    ]
    roots_df = find_roots(
        make_dataframe(spark, edges * 2, {"a": "bigint", "b": "bigint"})
    )
    expected = brute_force.find_connected_components(nodes, edges)
    assert_same_rows(
        roots_df, [(node, root) for node, root in expected.items() if node != root]
    )
