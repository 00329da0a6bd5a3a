"""Test multi-index hashing against brute-force Hamming search."""

import random

import pytest

from tallyhouse.llm.hamming_search import nearest_codes, sign_code
from tests.llm.corpus import documents

CODE_SCHEMA = "id long, code array<int>"


def brute_force_top_k(items, queries, k):
    def pack_codes(rows):
        valid_rows = [
            (i, code) for i, code in rows if i is not None and code is not None
        ]
        return {
            (i, sum(part << 16 * n for n, part in enumerate(code)))
            for i, code in valid_rows
        }

    for query_id, query in pack_codes(queries):
        distances = sorted(
            ((query ^ code).bit_count(), i) for i, code in pack_codes(items)
        )
        yield from (
            (query_id, n + 1, i, distance)
            for n, (distance, i) in enumerate(distances[:k])
        )


def assert_matches_brute_force(spark, items, queries, k, **options):
    input_dfs = [documents(spark, rows, CODE_SCHEMA) for rows in (items, queries)]
    actual = nearest_codes(*input_dfs, k, **options).collect()
    assert sorted(map(tuple, actual)) == sorted(brute_force_top_k(items, queries, k))


def test_searches_uniform_clustered_and_edge_case_codes_across_cells(spark):
    rng = random.Random(7)
    codes = [[rng.getrandbits(16) for _ in range(3)] for _ in range(900)]
    codes += [codes[0]] * 300 + [
        [codes[1][0], rng.getrandbits(4), 7] for _ in range(300)
    ]
    rng.shuffle(codes)
    items = [
        *enumerate(codes),
        (0, codes[0]),
        (None, codes[1]),
        (2000, None),
        (2050, [5]),
    ]
    queries = [row for row in items if (row[0] or 0) % 50 == 0]
    assert_matches_brute_force(spark, items, queries, k=5, cell_rows=150)


@pytest.mark.parametrize(
    "items, queries", [([(1, [7]), (2, [1])], [(9, [0])]), ([], [(9, [0])])]
)
def test_handles_fewer_than_k_items(spark, items, queries):
    assert_matches_brute_force(spark, items, queries, k=10)


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [], [], k=3)


def test_sign_code_sets_bits_for_positive_components(spark):
    vectors = [[1.0, -1.0, 0.0, None, float("nan"), 0.5], [1.0] * 17, [], None]
    df = spark.createDataFrame([(vector,) for vector in vectors], "vector array<float>")
    codes = [row[0] for row in df.select(sign_code("vector")).collect()]
    assert codes == [[0b100001], [0xFFFF, 1], None, None]
