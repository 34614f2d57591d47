"""Physical-plan properties every report keeps whatever the data size: no rows
evaluated in Python, no cartesian or nested-loop joins, and nothing funnelled
into a single partition before it has been aggregated."""

import contextlib
import inspect
import io
import os

import pytest

from platewise.plans import customers, marketplace, operations, quality

FORBIDDEN = ("EvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")
PASS_THROUGH = ("Project", "Filter", "AQEShuffleRead", "ShuffleQueryStage", "Sort")


def _jobs():
    for mod in (marketplace, customers, operations, quality):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if not name.startswith("_") and fn.__module__ == mod.__name__ and list(inspect.signature(fn).parameters) == ["spark", "folder"]:
                yield f"{mod.__name__.rsplit('.', 1)[-1]}.{name}", fn


JOBS = dict(_jobs())


def _plan(df) -> list[str]:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue().splitlines()


def _operator(line: str) -> str:
    return line.strip().lstrip(":+- ").split(" ")[0].split("(")[0]


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_stays_distributed_and_in_the_jvm(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    lines = _plan(JOBS[name](spark, folder))
    text = "\n".join(lines)
    assert not [k for k in FORBIDDEN if k in text]
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" not in line:
            continue
        below = next(_operator(x) for x in lines[i + 1:] if _operator(x) not in PASS_THROUGH)
        assert "Aggregate" in below, f"single partition over {below}"
