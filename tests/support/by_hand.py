"""Row-by-row reference implementations in pure Python, used to verify Spark results."""

from __future__ import annotations

from collections import defaultdict


def weight(row: dict) -> float:
    return (row["pi"] or 0) * (row["pif"] or 0.0)


def distinct_tags(row: dict) -> set[str]:
    return set(row["tags"] or []) - {None}


def drop_null_values(entries: dict | None) -> dict:
    return {key: value for key, value in (entries or {}).items() if value is not None}


def payouts(
    row: dict, rows: list[dict], campaigns: list[dict]
) -> dict[str, float | None]:
    """Return the row's budget share per matching campaign name. A share is None if the total weight is zero."""

    def compute_share(campaign: dict) -> float | None:
        matching_rows = [
            other
            for other in rows
            if other["date"] == row["date"] and campaign["tag"] in distinct_tags(other)
        ]
        total_weight = sum(map(weight, matching_rows))
        return weight(row) / total_weight * campaign["budget"] if total_weight else None

    sorted_campaigns = sorted(campaigns, key=lambda campaign: campaign["list_pos"])
    return {
        campaign["name"]: compute_share(campaign)
        for campaign in sorted_campaigns
        if campaign["tag"] in distinct_tags(row)
    }


def revenue_map(row: dict, rows: list[dict], campaigns: list[dict]) -> dict[str, float]:
    """Return the row's expected ``revs`` after allocation."""
    new_revs = {
        f"cp_{name}": share for name, share in payouts(row, rows, campaigns).items()
    }
    return drop_null_values(drop_null_values(row["revs"]) | new_revs)


def connected_components(edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = defaultdict(set)
    for src, dst in edges:
        merged = components[src] | components[dst] | {src, dst}
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def within_one_edit(left: str, right: str) -> bool:
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    return left[1:] in (right, right[1:]) or left == right[1:]
