"""Helpers for comparing results as multisets of rows."""

import math
from collections import Counter


def collect_rows(df, *columns):
    """Collect a DataFrame as a list of tuples, optionally selecting only `columns`."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def _mask_floats(row):
    return tuple("a float" if isinstance(value, float) else value for value in row)


def _group_floats_by_row(rows):
    grouped = {}
    for row in rows:
        floats = [value for value in row if isinstance(value, float)]
        grouped.setdefault(_mask_floats(row), []).append(floats)
    return {
        key: [value for floats in sorted(group) for value in floats]
        for key, group in grouped.items()
    }


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, counting duplicates. Only floats have a tolerance."""
    actual = actual if isinstance(actual, list) else collect_rows(actual)
    expected = [tuple(row) for row in expected]
    actual_counts = Counter(map(_mask_floats, actual))
    expected_counts = Counter(map(_mask_floats, expected))
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not extra and not missing, (
        f"{len(extra)} unexpected, such as {sorted(extra, key=repr)[:3]}; "
        f"{len(missing)} missing, such as {sorted(missing, key=repr)[:3]}"
    )
    expected_floats = _group_floats_by_row(expected)
    for key, actual_floats in _group_floats_by_row(actual).items():
        for left, right in zip(actual_floats, expected_floats[key]):
            assert math.isclose(
                left, right, rel_tol=1e-9, abs_tol=1e-12
            ), f"{key}: {left} != {right}"


def assert_matches_sql(df, connection, sql):
    expected = connection.sql(sql)
    assert df.columns == expected.columns, f"{df.columns} != {expected.columns}"
    assert_same_rows(df, expected.fetchall())
