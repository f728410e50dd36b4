"""Edge rules are serialized with their code and values, matched by fingerprint, and replaced only on request."""

import importlib
import os
import subprocess
import sys
from functools import partial

import pytest
from pyspark.sql.functions import lit
from roadloom.operators.edges import edge_rule, standard_edges
from roadloom.plans.build import build_graph, replace_rule
from roadloom.plans.feed import FEED_TABLE, sync_from_feed
from roadloom.plans.rule_code import CapturedCode
from roadloom.sources.store import Store
from tests.support.tables import STREET, make_ways_df

# Source of a user-defined module whose rule computes cost = length / (5 * 2 * 1).
USER_CODE = """
from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import pandas as pd
from pyspark.sql import functions as F

from roadloom.functions.geometry import line_length
from roadloom.operators.edges import edge_rule

SPEED = 5


@dataclass
class Boost:
    factor: float

    def apply(self, speed):
        return speed * self.factor


@cache
def unit(name="km"):
    return 1 if name in {"km", "kilometre", "kilometer"} else 1.6


def by_speed(boost):
    @F.pandas_udf("double")
    def hours(lengths: pd.Series) -> pd.Series:
        return lengths / boost.apply(SPEED)

    def cost(line, tags):
        @F.pandas_udf("double")
        def in_units(values: pd.Series) -> pd.Series:
            return values / unit()

        return in_units(hours(line_length(line)))

    return cost


rule = edge_rule(["name"], cost=by_speed(Boost(2)))
"""


@pytest.fixture
def user_rule(tmp_path_factory):
    """Yield a factory that loads the rule from an edited ``USER_CODE``. The module cannot be re-imported afterwards."""

    def import_rule(old="", new=""):
        module_dir = tmp_path_factory.mktemp("code")
        assert old in USER_CODE
        (module_dir / "own_rules.py").write_text(USER_CODE.replace(old, new))
        sys.path.insert(0, str(module_dir))
        try:
            return importlib.import_module("own_rules").rule
        finally:
            sys.path.remove(str(module_dir))

    def reload_rule(*replacement):
        sys.modules.pop("own_rules", None)
        return import_rule(*replacement)

    yield reload_rule
    sys.modules.pop("own_rules", None)


def read_edge_costs(store):
    return sorted(store.read("edges")["osm_id", "cost"].collect())


@pytest.mark.parametrize(
    "old, new",
    [
        ("SPEED = 5", "SPEED = 130"),
        ("Boost(2)", "Boost(3)"),
        ("lengths / boost", "lengths * boost"),
        ("speed * self.factor", "speed + self.factor"),
        ('name="km"', 'name="mile"'),
        ("values / unit()", "values * unit()"),
        ('["name"]', '["surface"]'),
    ],
)
def test_fingerprint_changes_with_code_or_values(spark, user_rule, old, new):
    assert (
        CapturedCode(user_rule()).fingerprint
        != CapturedCode(user_rule(old, new)).fingerprint
    )


def test_fingerprint_ignores_formatting_comments_and_docstrings(spark, user_rule):
    doc_edit = (
        "    def cost(line, tags):\n",
        '\n\n    def cost(line, tags):\n        """Hours."""\n        # Note.\n',
    )
    assert (
        CapturedCode(user_rule()).fingerprint
        == CapturedCode(user_rule(*doc_edit)).fingerprint
    )


def test_stored_rule_runs_and_matches_source_in_another_process(
    spark, tmp_path, user_rule
):
    state_dir = build_graph(
        make_ways_df(spark, STREET), str(tmp_path / "state"), rule=user_rule()
    ).folder
    (tmp_path / "own_rules.py").write_text(USER_CODE)
    script = f"""
import sys
from roadloom.plans.rules import rule_for_update
from roadloom.session import get_session
from roadloom.sources.store import Store
store = Store(get_session("local[1]"), {state_dir!r})
print(rule_for_update(store, None)(store.read("lines")).first().cost)
sys.path.append({str(tmp_path)!r})
import own_rules
rule_for_update(store, own_rules.rule)
"""
    env = os.environ | {"PYTHONHASHSEED": "7", "PYTHONPATH": os.pathsep.join(sys.path)}
    result = subprocess.run(
        [sys.executable, "-c", script],
        env=env,
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert (result.returncode, result.stdout.strip()) == (0, "26.0"), result.stderr


def test_rejects_rule_that_captures_a_column(spark):
    with pytest.raises(ValueError, match="make it inside the rule"):
        CapturedCode(
            partial(lambda df, cost: df.withColumn("cost", cost), cost=lit(1.0))
        )
