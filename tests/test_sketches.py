"""Test that sketch estimates stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from ledgerwatch.definitions import load_definitions
from ledgerwatch.operators import bloom
from ledgerwatch.sketches import resends, traffic
from ledgerwatch.sources.warehouse import Warehouse
from tests.support import to_rows, run_sql, sample_dir, make_payment, write_tables

STATEMENTS = load_definitions()
TRANSACTIONS_WITH_CITY_SQL = f"(FROM fact_transactions LEFT JOIN ({STATEMENTS['terminal_cities']}) USING (terminal))"


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, awkward_dir, empty_dir):
    return {"awkward": awkward_dir, "empty": empty_dir}.get(
        request.param
    ) or sample_dir("sf0.1")


def test_active_cards(spark, data_dir):
    exact = run_sql(
        f"""WITH uses AS (SELECT city, trans_date::DATE AS day, card_num FROM {TRANSACTIONS_WITH_CITY_SQL}
                          WHERE card_num IS NOT NULL AND trans_date IS NOT NULL)
            SELECT city, day + ago, count(*) FILTER (ago = 0) AS transactions,
                   count(DISTINCT card_num) FILTER (ago = 0), count(DISTINCT card_num)
            FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS ago FROM uses)
            GROUP BY ALL HAVING transactions > 0""",
        data_dir,
    )
    estimates = {
        row[:3]: row[3:]
        for row in to_rows(traffic.approx_active_cards(spark, data_dir))
    }
    assert len(estimates) == exact.num_rows
    for row in to_rows(exact):
        assert estimates[row[:3]] == pytest.approx(row[3:], rel=0.05)


def test_amount_quantiles(spark, data_dir):
    exact = run_sql(
        f"""SELECT city, oper_type, count(*), list(amt ORDER BY amt) FROM {TRANSACTIONS_WITH_CITY_SQL}
            WHERE amt IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    amounts_by_group = {row[:3]: row[3] for row in to_rows(exact)}
    estimates = to_rows(traffic.approx_amount_quantiles(spark, data_dir))
    assert len(estimates) == len(amounts_by_group)
    for row in estimates:
        amounts = amounts_by_group[row[:3]]
        tolerance = 0.002 * row[2] + 1
        for quantile, estimate in zip(traffic.QUANTILES.values(), row[3:]):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * row[2] <= max_rank + tolerance
            )


def check_heavy_keys(spark, data_dir):
    estimates = {
        row[:2]: row[2:] for row in to_rows(traffic.approx_heavy_keys(spark, data_dir))
    }
    for column in ("card_num", "terminal"):
        count_sql = (
            f"SELECT {column}, count({column}) FROM fact_transactions GROUP BY ALL"
        )
        counts = dict(to_rows(run_sql(count_sql, data_dir)))
        total = sum(counts.values())
        for value, count in counts.items():
            if estimate := estimates.pop((column, value), None):
                assert count >= 0.001 * total
                assert estimate == (pytest.approx(count, abs=0.001 * total), total)
            else:
                assert count <= 0.002 * total
    assert not estimates


def test_heavy_keys(spark, data_dir):
    check_heavy_keys(spark, data_dir)


def test_heavy_keys_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    cards = (f"busy {n % 7}" if n % 67 == 0 else f"rare {n}" for n in range(60_000))
    payments = [make_payment("1", None, card) for card in cards]
    check_heavy_keys(spark, write_tables(tmp_path, fact_transactions=payments))


def test_seen_transactions(spark, data_dir, tmp_path):
    exact = run_sql(
        f"""SELECT trans_id, count(*), trans_id IN (SELECT trans_id FROM fact_transactions)
            FROM ({STATEMENTS["valid_lines"]}) WHERE trans_id IS NOT NULL GROUP BY trans_id""",
        data_dir,
    )
    is_loaded = {row[:2]: row[2] for row in to_rows(exact)}
    estimates = to_rows(resends.approx_seen_transactions(spark, data_dir, tmp_path))
    assert len(estimates) == len(is_loaded)
    assert all(row[2] for row in estimates if is_loaded[row[:2]])
    new_id_flags = [row[2] for row in estimates if not is_loaded[row[:2]]]
    assert sum(new_id_flags) <= 0.01 * len(new_id_flags)
    filter_bytes = (
        Warehouse(spark, tmp_path)[resends.ID_FILTER]
        .agg(F.sum(F.length("bitmap")))
        .first()[0]
    )
    assert (filter_bytes or 0) <= 4096 + 1.5 * Warehouse(spark, data_dir)[
        "fact_transactions"
    ].count()


def test_bloom_filter_is_identical_with_and_without_shuffle(
    strained, awkward_dir, monkeypatch
):
    fact_df = Warehouse(strained, awkward_dir)["fact_transactions"]
    unshuffled_filter = to_rows(bloom.bloom_filter(fact_df, "trans_id"))
    monkeypatch.setattr(bloom, "FEW_BLOCKS", 0)
    assert to_rows(bloom.bloom_filter(fact_df, "trans_id")) == unshuffled_filter
