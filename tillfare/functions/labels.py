"""Assign labels from lookup lists, thresholds and ordered rules. Mappings are inlined to avoid joins."""

from collections.abc import Mapping, Sequence

from tillfare.functions.sql import literal, quote_literals


def first_matching_label(rules: Mapping[str, str], default: str | None = None) -> str:
    """Return the label of the first matching ``{label: condition}`` rule, or the default."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {literal(label)}" for label, condition in rules.items()
    )
    return f"CASE {when_clauses} ELSE {'NULL' if default is None else literal(default)} END"


def all_matching_labels(rules: Mapping[str, str]) -> str:
    """Return an array with the labels of all matching ``{label: condition}`` rules, in rule order."""
    label_exprs = ", ".join(
        f"IF({condition}, {literal(label)}, NULL)" for label, condition in rules.items()
    )
    return f"array_compact(array({label_exprs}))"


def label_by_group(
    value: str, groups: Mapping[str, Sequence[str]], default: str
) -> str:
    """Return the label of the ``{label: members}`` group containing the exact value, or the default."""
    rules = {
        label: f"{value} IN ({quote_literals(members)})"
        for label, members in groups.items()
    }
    return first_matching_label(rules, default)


def label_by_threshold(value: str, thresholds: Mapping[str, int], default: str) -> str:
    """Return the label of the highest ``{label: threshold}`` that the value meets or exceeds, or the default."""
    sorted_labels = sorted(thresholds, key=thresholds.get, reverse=True)
    return first_matching_label(
        {label: f"{value} >= {thresholds[label]}" for label in sorted_labels}, default
    )
