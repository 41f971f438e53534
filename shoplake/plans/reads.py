"""Which stored tables and views a DataFrame reads, taken from its plan."""

from __future__ import annotations

from pyspark.sql import DataFrame


def tables_read(df: DataFrame) -> list[str]:
    """Names of the tables and views that ``df`` reads itself, sorted, each once.

    A view counts as itself, not as the tables behind it.  Files of a stored
    table version (``<table>/v=<version>``) count as that table, other files by
    the name of their folder or file.  Needs a session with its own JVM, since
    the plan is read there.
    """
    found: set[str] = set()
    todo = [df._jdf.queryExecution().analyzed()]
    while todo:
        node = todo.pop()
        kind = node.getClass().getSimpleName()
        if kind == "View":
            found.add(node.desc().identifier().table())
            continue
        if kind == "LogicalRelation":
            found.add(_relation_name(node))
        for inner in (node.children(), node.subqueries()):
            todo.extend(inner.apply(i) for i in range(inner.size()))
    return sorted(found)


def _relation_name(relation) -> str:
    if relation.catalogTable().isDefined():
        return relation.catalogTable().get().identifier().table()
    path = relation.relation().location().rootPaths().head()
    return (path.getParent() if path.getName().startswith("v=") else path).getName()
