"""Check registered queries against independent results on typical, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from onblock.registry import discover_queries

QUERIES = discover_queries()


@pytest.fixture(scope="module", params=["typical_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir) -> Iterator[dict[str, Future]]:
    """Run the selected queries concurrently, since one small query can't saturate the machine."""
    selected_names = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.path == request.path
    )
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in selected_names
        }
        pool.shutdown(cancel_futures=True)


def _nulls_first_key(*columns: str):
    return lambda row: [(row[column] is not None, row[column]) for column in columns]


def _delay_descending_key(row: dict) -> tuple:
    return row["delay_percentage"] is None, -(row["delay_percentage"] or 0)


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("otp_by_carrier", _delay_descending_key),
        ("otp_by_airport", _delay_descending_key),
        ("monthly_for_carrier", _nulls_first_key("year", "month")),
        ("yearly_delay_trend", _nulls_first_key("year")),
        ("yearly_delay_trend_null_safe", _nulls_first_key("year")),
        ("cancellations_by_carrier_year", _nulls_first_key("year", "carrier")),
    ],
)
def test_row_order(name, order, results):
    rows = results[name].result().to_pylist()
    assert rows == sorted(rows, key=order)
