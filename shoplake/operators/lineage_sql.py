"""DuckDB SQL for the lineage jobs, as a second engine's answer over ``lineage_edges``.

Recursion is bounded by the number of distinct nodes, the longest a
shortest path can be.
"""

_EDGES = """
e AS (SELECT DISTINCT upstream, downstream FROM lineage_edges
      WHERE upstream IS NOT NULL AND downstream IS NOT NULL),
n AS (SELECT count(*) AS k FROM (SELECT upstream FROM e UNION SELECT downstream FROM e))
"""


def _closure(src: str, dst: str) -> str:
    return f"""
WITH RECURSIVE {_EDGES},
walk(node, related, depth) AS (
  SELECT {src}, {dst}, 1 FROM e
  UNION
  SELECT w.node, e.{dst}, w.depth + 1 FROM walk w JOIN e ON w.related = e.{src}
  WHERE w.depth < (SELECT k FROM n)
)
SELECT node, related, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY node, related
"""


LINEAGE_DOWNSTREAM_CLOSURE = _closure("upstream", "downstream")
LINEAGE_UPSTREAM_CLOSURE = _closure("downstream", "upstream")

LINEAGE_CYCLES = f"""
SELECT node, depth AS cycle_length FROM ({LINEAGE_DOWNSTREAM_CLOSURE}) WHERE node = related
"""

MODELS_SKIPPED_AFTER_FAILURE = f"""
WITH RECURSIVE {_EDGES},
walk(node, depth) AS (
  SELECT downstream, 1 FROM e WHERE upstream IN ('shop_raw.orders')
  UNION
  SELECT e.downstream, w.depth + 1 FROM walk w JOIN e ON w.node = e.upstream
  WHERE w.depth < (SELECT k FROM n)
)
SELECT node, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY node
"""

LINEAGE_NODE_DEGREES = f"""
WITH {_EDGES},
nodes AS (SELECT upstream AS node FROM e UNION SELECT downstream FROM e)
SELECT nodes.node,
       (SELECT count(*) FROM e WHERE e.downstream = nodes.node) AS n_upstream,
       (SELECT count(*) FROM e WHERE e.upstream = nodes.node) AS n_downstream
FROM nodes
"""

LINEAGE_BUILD_LEVELS = f"""
WITH RECURSIVE {_EDGES},
nodes AS (SELECT upstream AS node FROM e UNION SELECT downstream FROM e),
reach(node, related, depth) AS (
  SELECT upstream, downstream, 1 FROM e
  UNION
  SELECT r.node, e.downstream, r.depth + 1 FROM reach r JOIN e ON r.related = e.upstream
  WHERE r.depth < (SELECT k FROM n)
),
cyclic AS (SELECT DISTINCT node FROM reach WHERE node = related),
tainted AS (SELECT node FROM cyclic UNION SELECT r.related FROM reach r JOIN cyclic c ON r.node = c.node),
clean_e AS (SELECT * FROM e WHERE upstream NOT IN (SELECT node FROM tainted)
                              AND downstream NOT IN (SELECT node FROM tainted)),
sources AS (SELECT node FROM nodes WHERE node NOT IN (SELECT downstream FROM e)),
path(node, len) AS (
  SELECT node, 0 FROM sources
  UNION
  SELECT clean_e.downstream, p.len + 1 FROM path p JOIN clean_e ON p.node = clean_e.upstream
)
SELECT nodes.node,
       CASE WHEN nodes.node IN (SELECT node FROM tainted) THEN NULL
            ELSE CAST((SELECT max(len) FROM path WHERE path.node = nodes.node) AS INTEGER) END AS level
FROM nodes
"""
