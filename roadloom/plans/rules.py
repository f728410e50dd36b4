"""Persist the edge rule with its graph, so that every update applies the same rule as the build.

The rule's code and captured values are written to the ``rule`` folder, and each captured DataFrame to a
``rule_table_<n>`` table. Builds and updates run this stored copy, so they do not depend on the caller's
code. A rule passed to an update is only validated against the stored one.
"""

from __future__ import annotations

import sys

from roadloom.operators.edges import EdgeRule
from roadloom.plans.rule_code import CapturedCode, deserialize_callable
from roadloom.sources.files import HadoopPath
from roadloom.sources.store import Store

_RULE_TABLE_PREFIX = "rule_table_"


def save_rule(store: Store, rule: EdgeRule) -> EdgeRule:
    """Write a rule to the store, replacing any existing rule, and return the stored copy."""
    code = CapturedCode(rule)
    payload, tables = code.pack()
    for name in store.names():
        if name.startswith(_RULE_TABLE_PREFIX):
            store.forget(name)
    for index, table in enumerate(tables):
        store.write(f"{_RULE_TABLE_PREFIX}{index}", table)
    store.reserve("rule")
    _rule_code_path(store).create(payload)
    store.notes["rule"] = {
        "fingerprint": code.fingerprint,
        "python": sys.implementation.cache_tag,
    }
    return rule_for_update(store, None)


def rule_for_update(store: Store, expected_rule: EdgeRule | None) -> EdgeRule:
    """Load the stored rule. Raises ``ValueError`` if ``expected_rule`` differs from it in code or captured values."""
    metadata = store.notes["rule"]
    if metadata["python"] != sys.implementation.cache_tag:
        raise ValueError(
            f"the edge rule of {store.folder} was compiled by {metadata['python']}; use replace_rule"
        )
    if (
        expected_rule is not None
        and CapturedCode(expected_rule).fingerprint != metadata["fingerprint"]
    ):
        raise ValueError(
            f"{store.folder} was built under another edge rule; use replace_rule to change it"
        )
    return deserialize_callable(
        _rule_code_path(store).read(),
        store.spark,
        lambda index: store.read(f"{_RULE_TABLE_PREFIX}{index}"),
    )


def _rule_code_path(store: Store) -> HadoopPath:
    return HadoopPath(store.spark, f"{store.folders('rule')[0]}/code.pickle")
