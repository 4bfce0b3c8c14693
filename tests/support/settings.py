"""Spark configuration overrides and input variants for job tests."""

from __future__ import annotations

from contextlib import contextmanager

# Disable automatic broadcast joins to match production, where the growing tables are too large to broadcast.
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
INPUT_VARIANTS = ["sf0.01", "rough", "rough-no-broadcast", "empty"]


@contextmanager
def settings(spark, values: dict[str, str]):
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def input_of_kind(request):
    """Yield the input directory for a parametrized fixture, with that variant's Spark configuration applied."""
    name, _, variant = request.param.partition("-")
    get_fixture = request.getfixturevalue
    with settings(get_fixture("spark"), NO_BROADCAST if variant else {}):
        yield (
            str(get_fixture("data_dir") / name)
            if name.startswith("sf")
            else get_fixture(f"{name}_dir")
        )
