"""Builders of reference SQL (DuckDB dialect) shared by the report modules.

Bounded propagation is spelled as one common table expression per round, each a
join of the previous round's labels with the arcs, so the reference stays linear in
the graph size instead of enumerating paths.
"""


def bounded_label_ctes(rounds: int, vertices: str, arcs: str, prefix: str = "lab") -> str:
    """CTEs ``{prefix}0 .. {prefix}{rounds}`` of ``(id, label)`` after k rounds.

    ``vertices`` names a relation with ``id``; ``arcs`` one with ``src`` and ``dst``.
    """
    parts = [f"{prefix}0 AS (SELECT id, id AS label FROM {vertices})"]
    for k in range(1, rounds + 1):
        prev = f"{prefix}{k - 1}"
        parts.append(
            f"{prefix}{k} AS (SELECT v.id, least(v.label, coalesce(min(p.label), v.label)) AS label "
            f"FROM {prev} v LEFT JOIN {arcs} a ON a.dst = v.id LEFT JOIN {prev} p ON p.id = a.src "
            f"GROUP BY v.id, v.label)"
        )
    return ",\n".join(parts)
