"""Run parametrized test cases concurrently, since Spark is mostly idle on small tables."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_selected(
    request: pytest.FixtureRequest, check: Callable[[str, str], None]
) -> dict[tuple, Future]:
    """Call `check(name, data_dir)` for each selected test that uses the requesting fixture.

    Each test must be parametrized by `name` and `data`, where `data` names a data directory fixture.
    """
    cases = [
        (test.callspec.params["name"], test.callspec.params["data"])
        for test in request.session.items
        if request.fixturename in test.fixturenames and test.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            case: pool.submit(check, case[0], request.getfixturevalue(case[1]))
            for case in cases
        }
