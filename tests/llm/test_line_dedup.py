import random
import re
from collections import defaultdict
from itertools import combinations
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from starhouse.llm import buckets
from starhouse.llm.line_dedup import LineMatchingConfig, dedup_lines
from starhouse.operators import lookup
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, components, prose


def brute_force_dedup(texts: list[str]) -> list[str]:
    lines = {
        (doc_id, line_no): line
        for doc_id, text in enumerate(texts)
        for line_no, line in enumerate(text.split("\n"))
    }
    stripped = {key: line.strip() for key, line in lines.items() if line.strip()}
    shingles = {
        key: {line[start : start + 8] for start in range(max(1, len(line) - 7))}
        for key, line in stripped.items()
    }
    edges = (
        (a, b)
        for a, b in combinations(shingles, 2)
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    )
    roots = components(shingles, edges)
    retained_lines = defaultdict(list)
    for key, line in lines.items():
        if roots.get(key, key) == key:
            retained_lines[key[0]].append(line)
    return ["\n".join(retained_lines[doc_id]) for doc_id in range(len(texts))]


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Synthetic texts with chains and clusters of line variants above and below the similarity threshold."""
    rng, lines = (
        random.Random(6),
        ["", " ", "ok", " ok\r", "okay", "ha " * 9, "ha " * 90] * 2,
    )
    for num_variants, num_words in [(2, 12)] * 20 + [(12, 30)] * 5 + [(120, 25)]:
        variants = [prose(rng, num_words)]
        for _ in range(num_variants):
            parent = rng.choice(variants)
            pos = rng.randrange(len(parent))
            variants.append(
                parent[:pos] + rng.choice(["", "😀", prose(rng, 3)]) + parent[pos + 1 :]
            )
        lines += variants
    rng.shuffle(lines)
    return ["\n".join(lines[start : start + 3]) for start in range(0, len(lines), 3)]


@pytest.mark.parametrize("as_if_huge", [False, True])
def test_keeps_first_line_per_component_without_python_udfs(
    table, texts, monkeypatch, as_if_huge
):
    if as_if_huge:
        monkeypatch.setattr(buckets, "FEW_OUTSIDERS", 2)
        monkeypatch.setattr(buckets, "SLICE_MEMBERS", 5)
        monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        result = dedup_lines(table(enumerate(texts)))
    assert [row.text for row in sorted(result.collect())] == brute_force_dedup(texts)
    for df in [result, *(call.args[0]._df for call in write_spy.call_args_list)]:
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)


def test_templated_lines_avoid_all_pairs_comparison(table, monkeypatch):
    rng = random.Random(7)
    pair_counts = []
    generate_pairs = buckets._pairs_with_outsiders
    template = prose(rng, 30)
    monkeypatch.setattr(buckets, "FEW_OUTSIDERS", 8)
    monkeypatch.setattr(
        buckets,
        "_pairs_with_outsiders",
        lambda df: pair_counts.append(generate_pairs(df).count()) or generate_pairs(df),
    )
    result = dedup_lines(
        table(
            (doc_id, f"{template} {rng.randbytes(20).hex()}") for doc_id in range(1000)
        )
    )
    assert result.where("n_removed > 0").isEmpty() and sum(pair_counts) < 10_000


def test_bitset_filter_prunes_long_line_candidates_before_shingle_comparison(
    table, monkeypatch
):
    rng = random.Random(8)
    counts = []
    generate_pairs = buckets._pairs_with_outsiders
    # Synthetic lines: copies of one hex string, each with twelve random characters replaced.
    original = rng.randbytes(450).hex()
    mutations = [rng.sample(range(len(original)), 12) for _ in range(150)]
    lines = [
        "".join("#" if pos in positions else char for pos, char in enumerate(original))
        for positions in mutations
    ]

    def generate_and_count_pairs(df):
        pairs = generate_pairs(df)
        counts.extend(
            [
                pairs.count(),
                pairs.where(
                    buckets._passes_bitset_filter(LineMatchingConfig().similarity())
                ).count(),
            ]
        )
        return pairs

    monkeypatch.setattr(buckets, "_pairs_with_outsiders", generate_and_count_pairs)
    result = dedup_lines(table(enumerate(lines)))
    assert [row.text for row in sorted(result.collect())] == brute_force_dedup(lines)
    num_candidates, num_compared = counts
    assert num_candidates > 1000 and num_compared < num_candidates / 10


def test_ignores_leading_and_trailing_ascii_whitespace(table):
    spaces = " \t\v\f\r"
    padded = [line for space in spaces for line in (f"{space}né", f"né{space}", space)]
    result = dedup_lines(
        table([(1, "né"), (2, "\n".join([*padded, "n é", "né\u00a0"]))])
    )
    assert [row.text for row in sorted(result.collect())] == [
        "né",
        "\n".join([*spaces, "n é", "né\u00a0"]),
    ]


def test_preserves_rows_and_columns_for_edge_case_documents(table, odd_documents):
    repetitive_df = table([(7, "Again and again\n" * 100_000)])
    result = dedup_lines(
        odd_documents.unionByName(repetitive_df, allowMissingColumns=True)
    )
    assert result.columns == [*odd_documents.columns, "n_lines", "n_removed"]
    expected = [
        (doc_id, text, 0 if text is None else text.count("\n") + 1, 0)
        for doc_id, text, *_ in set(EDGE_CASE_DOCUMENTS)
    ]
    expected += [(5, "", 1, 1), (7, "Again and again\n", 100_001, 99_999)]
    assert_same_rows(
        result.select("doc_id", "text", "n_lines", "n_removed").collect(), expected
    )


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        LineMatchingConfig(threshold=0)
